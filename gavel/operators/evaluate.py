"""Cross-validation folds, ROC curves and areas, all as distributed plans.

Inputs are tables of (fold, label, score). Tied scores are collapsed first
(a partial aggregation), running class counts come from range-partitioned
slices (:mod:`gavel.operators.ordering`), and the 100-point resampling only
ever windows over the grid itself. No step sends a whole fold through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.ordering import rank_within, running_totals


class TooFewRows(ValueError):
    """A class has fewer rows than folds requested."""


def fold_of_rank(rank, size, k: int):
    """Fold of the rank-th row (0-based) of a class of ``size`` rows cut into k blocks.

    The first ``size mod k`` blocks hold one row more than the others.
    """
    q = F.floor(size / k)
    m = size - q * k
    big = m * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(m + F.floor((rank - big) / q)).cast("int")


def _check_class_sizes(ranked: DataFrame, within: list[str], label: str, k: int) -> None:
    """Fail unless every class (within every group) has at least k rows.

    Runs on the checkpointed ranking, so it costs a scan of the ranks only.
    """
    sizes = ranked.groupBy(*within, label).agg(F.max("_class_rows").alias("n"))
    per_group = sizes.groupBy(*within).agg(
        F.sum(F.when(F.col(label), F.col("n")).otherwise(0)).alias("n_true"),
        F.sum(F.when(~F.col(label), F.col("n")).otherwise(0)).alias("n_false"),
    )
    short = per_group.where((F.col("n_true") < k) | (F.col("n_false") < k)).limit(1).collect()
    if short or (not within and not per_group.limit(1).collect()):
        detail = short[0].asDict() if short else {"n_true": 0, "n_false": 0}
        raise TooFewRows(f"a class has fewer than k={k} rows: {detail}")


def require_rows(df: DataFrame, k: int, label: str = "sold_ind") -> None:
    """Fail unless both classes have at least k rows."""
    n_true, n_false = df.agg(F.count_if(F.col(label)), F.count_if(~F.col(label))).first()
    if min(n_true, n_false) < k:
        raise TooFewRows(f"a class has fewer than k={k} rows: {n_true} with {label}, {n_false} without")


def stratified_folds(
    df: DataFrame,
    k: int = 10,
    label: str = "sold_ind",
    order: Sequence[str] = ("page_id", "pos"),
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a test fold; each class is cut, in ``order``, into k contiguous blocks.

    No shuffling of rows: fold sizes within a class differ by at most one and
    do not grow with the fold number. Fails when a class (within each group of
    ``within``) has fewer than k rows.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    group = [*within, label]
    ranked = rank_within(df, group, list(order), rank_col="_rank", size_col="_class_rows")
    _check_class_sizes(ranked, list(within), label, k)
    return ranked.withColumn("fold", fold_of_rank(F.col("_rank"), F.col("_class_rows"), k)).drop(
        "_rank", "_class_rows"
    )


def stand_in_scores(clean: DataFrame, k: int = 3) -> DataFrame:
    """A model-free score over cleaned listings, for exercising the ROC tools.

    score = (1000 - price + 500 if the title contains 'new') / 1500; label is
    the sold flag as 0/1; folds as in :func:`stratified_folds`.
    """
    bonus = F.when(F.col("ad_title").contains("new"), F.lit(500)).otherwise(F.lit(0))
    score = (F.lit(1000) - F.col("price") + bonus).cast("double") / F.lit(1500.0)
    # Scored first, so that ranking the rows for their folds moves no titles.
    folded = stratified_folds(clean.select("page_id", "pos", "sold_ind", score.alias("score")), k=k)
    return folded.select("page_id", "pos", "fold", F.col("sold_ind").cast("int").alias("label"), "score")


def roc_points(scores: DataFrame, by: str = "fold", label: str = "label", score: str = "score") -> DataFrame:
    """:func:`roc_points_of_counts` for rows that each have a 0/1 label."""
    y = F.col(label).cast("long")
    return roc_points_of_counts(
        scores.select(F.col(by).alias("fold"), F.col(score).alias("score"), y.alias("pos"), (1 - y).alias("neg"))
    )


def roc_points_of_counts(counts: DataFrame) -> DataFrame:
    """One row per (fold, distinct score), highest score first, with running counts.

    ``counts``: fold, score, pos and neg, the rows of each class; scores may repeat.
    Columns: fold, rank (0-based), threshold, pos, neg (rows at this score),
    tp, fp (rows scoring at least this), n_pos, n_neg (fold totals).
    """
    collapsed = counts.groupBy("fold", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = running_totals(
        collapsed, ["fold"], [F.desc("score")], {"pos": F.col("pos"), "neg": F.col("neg")}, rank_col="rank"
    )
    return totals.select(
        "fold",
        "rank",
        F.col("score").alias("threshold"),
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.col("total_pos").alias("n_pos"),
        F.col("total_neg").alias("n_neg"),
    )


def _rate(count, total):
    return F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), count.cast("double") / total.cast("double"))


def roc_curve_from_points(points: DataFrame) -> DataFrame:
    """The curve: an origin point per fold, then one point per distinct score."""
    body = points.select(
        "fold",
        (F.col("rank") + 1).cast("int").alias("point_index"),
        "threshold",
        F.col("fp").cast("long").alias("fp"),
        F.col("tp").cast("long").alias("tp"),
        _rate(F.col("fp"), F.col("n_neg")).alias("fpr"),
        _rate(F.col("tp"), F.col("n_pos")).alias("tpr"),
    )
    origin = (
        points.where(F.col("rank") == 0)
        .select(
            "fold",
            F.lit(0).alias("point_index"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit(0).cast("long").alias("fp"),
            F.lit(0).cast("long").alias("tp"),
            _rate(F.lit(0), F.col("n_neg")).alias("fpr"),
            _rate(F.lit(0), F.col("n_pos")).alias("tpr"),
        )
    )
    return origin.unionByName(body)


def roc_curve(scores: DataFrame, by: str = "fold", label: str = "label", score: str = "score") -> DataFrame:
    """Per fold: false and true positive counts and rates at each distinct score."""
    return roc_curve_from_points(roc_points(scores, by, label, score))


def roc_auc_from_points(points: DataFrame) -> DataFrame:
    """Trapezoid area under each fold's curve, from its per-score counts.

    The trapezoid between consecutive points has width neg / n_neg and mean
    height (2 tp - pos) / (2 n_pos), so the area is a plain sum per fold: the
    share of (positive, negative) pairs ordered correctly, ties counting half.
    Null for a fold lacking a class.
    """
    area = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2.0)
    return points.groupBy("fold").agg(
        F.sum(area).alias("_area"), F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg")
    ).select(
        "fold",
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
    )


def roc_auc(scores: DataFrame, by: str = "fold", label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under each fold's ROC curve."""
    return roc_auc_from_points(roc_points(scores, by, label, score))


def cv_auc(aucs: DataFrame) -> DataFrame:
    """The unweighted mean of per-fold areas (not the area of pooled scores)."""
    return aucs.agg(F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("auc").alias("cv_auc"))


def grid_fpr(g, n_grid: int):
    """The g-th point of an even grid over [0, 1]; the last point is exactly 1."""
    g = F.col(g) if isinstance(g, str) else g
    return F.when(g == n_grid - 1, F.lit(1.0)).otherwise(g.cast("double") * F.lit(1.0 / (n_grid - 1)))


def _first_grid_index(x, n_grid: int, above: bool):
    """Smallest grid index whose value is > x (above) or largest whose value is < x."""
    scaled = x * F.lit(float(n_grid - 1))
    if above:
        base = F.floor(scaled).cast("int")
        cands = [base - 1, base, base + 1, base + 2]
        hit = [F.when((c >= 0) & (c <= n_grid - 1) & (grid_fpr(c, n_grid) > x), c) for c in cands]
        return F.coalesce(*hit, F.lit(n_grid))
    base = F.ceil(scaled).cast("int")
    cands = [base + 1, base, base - 1, base - 2]
    hit = [F.when((c >= 0) & (c <= n_grid - 1) & (grid_fpr(c, n_grid) < x), c) for c in cands]
    return F.coalesce(*hit, F.lit(-1))


def interpolate_roc(curve: DataFrame, n_grid: int = 100) -> DataFrame:
    """Each fold's curve read at an even grid of false positive rates.

    At a grid value that a curve point hits exactly, the largest tpr there
    (top of a vertical step); elsewhere linear interpolation between the last
    point below (its largest tpr) and the first point above (its smallest).
    Every curve point is assigned to the grid cells it bounds, so only
    tables of n_grid rows per fold are windowed.
    """
    pts = (
        curve.where(F.col("fpr").isNotNull())
        .groupBy("fold", "fp")
        .agg(F.first("fpr").alias("x"), F.max("tpr").alias("ymax"), F.min("tpr").alias("ymin"))
    )
    x = F.col("x")
    exact_g = F.round(x * F.lit(float(n_grid - 1))).cast("int")
    exact = (
        pts.where(grid_fpr(exact_g, n_grid) == x)
        .groupBy("fold", exact_g.alias("g"))
        .agg(F.max("ymax").alias("y_exact"))
    )
    below = pts.groupBy("fold", _first_grid_index(x, n_grid, above=True).alias("g")).agg(
        F.max(F.struct("x", "ymax")).alias("lo")
    )
    above = pts.groupBy("fold", _first_grid_index(x, n_grid, above=False).alias("g")).agg(
        F.min(F.struct("x", "ymin")).alias("hi")
    )
    folds = curve.select("fold").distinct()
    grid = folds.select("fold", F.explode(F.sequence(F.lit(0), F.lit(n_grid - 1))).alias("g"))
    joined = grid.join(exact, ["fold", "g"], "left").join(below, ["fold", "g"], "left").join(above, ["fold", "g"], "left")
    up = Window.partitionBy("fold").orderBy("g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("fold").orderBy(F.desc("g")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = joined.withColumn("lo", F.max("lo").over(up)).withColumn("hi", F.min("hi").over(down))
    gx = grid_fpr(F.col("g"), n_grid)
    slope = (F.col("hi.ymin") - F.col("lo.ymax")) / (F.col("hi.x") - F.col("lo.x"))
    tpr = F.coalesce(F.col("y_exact"), slope * (gx - F.col("lo.x")) + F.col("lo.ymax"))
    return filled.select("fold", F.col("g").cast("int").alias("grid_index"), gx.alias("fpr"), tpr.alias("tpr"))


def mean_roc(grid_curves: DataFrame, n_grid: int = 100) -> DataFrame:
    """Mean tpr per grid point over folds, the first pinned to 0 and the last to 1."""
    mean = grid_curves.groupBy("grid_index").agg(F.avg("tpr").alias("mean_tpr"))
    pinned = (
        F.when(F.col("grid_index") == 0, F.lit(0.0))
        .when(F.col("grid_index") == n_grid - 1, F.lit(1.0))
        .otherwise(F.col("mean_tpr"))
    )
    return mean.select("grid_index", grid_fpr("grid_index", n_grid).alias("fpr"), pinned.alias("mean_tpr"))


def mean_roc_auc(mean_curve: DataFrame) -> DataFrame:
    """Trapezoid area under the mean curve (n_grid points, one small window)."""
    w = Window.orderBy("grid_index")
    steps = mean_curve.select(
        (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("mean_tpr") + F.lag("mean_tpr").over(w)) / 2.0
    ).toDF("a")
    return steps.agg(F.coalesce(F.sum("a"), F.lit(0.0)).alias("mean_auc"))


def roc_report(curve: DataFrame, aucs: DataFrame, mean_curve: DataFrame, mean_auc: DataFrame) -> DataFrame:
    """The content of the ROC figure as one table: series, point_index, fpr, tpr, auc.

    Series 'fold_<f>' hold each fold's points and area, 'chance' the diagonal,
    'mean' the grid curve and its area.
    """
    spark = curve.sparkSession
    folds = curve.join(aucs, "fold", "left").select(
        F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("series"),
        F.col("point_index").cast("int"),
        "fpr",
        "tpr",
        "auc",
    )
    chance = spark.createDataFrame(
        [("chance", 0, 0.0, 0.0, None), ("chance", 1, 1.0, 1.0, None)],
        "series string, point_index int, fpr double, tpr double, auc double",
    )
    area = mean_auc.select("mean_auc").scalar()
    mean = mean_curve.select(
        F.lit("mean").alias("series"),
        F.col("grid_index").cast("int").alias("point_index"),
        "fpr",
        F.col("mean_tpr").alias("tpr"),
        area.alias("auc"),
    )
    return folds.unionByName(chance).unionByName(mean)


def approx_roc_auc(
    scores: DataFrame, by: str = "fold", label: str = "label", score: str = "score", steps: int = 8192
) -> DataFrame:
    """Per fold AUC from scores in bins that widen with the distance from the fold's median.

    A bin is about ``1 / steps`` of its distance wide, so the bulk of the scores is told
    apart however far the extremes lie, and a fold has a few hundred thousand bins at
    most. The exact pair-counting formula then runs over the bins; pairs that share a bin
    count one half, which bounds the error by the share of pairs falling in one bin.
    Null for a fold lacking a class.
    """
    medians = scores.groupBy(by).agg(F.percentile_approx(score, 0.5).alias("_median"))
    away = F.col(score) - F.col("_median")
    # Scores closer than about 1e-9 count as equal.
    place = F.signum(away) * F.log1p(F.abs(away) * 1e9) * steps
    binned = scores.join(F.broadcast(medians), by).select(
        by, F.floor(place).cast("long").alias("bin"), F.col(label).cast("long").alias("y")
    )
    per_bin = binned.groupBy(by, "bin").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    w = Window.partitionBy(by).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bin.withColumn("tp", F.sum("pos").over(w))
    area = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2.0)
    agg = cum.groupBy(by).agg(F.sum(area).alias("_a"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(
        F.col(by).alias("fold"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("_a") / (F.col("p").cast("double") * F.col("n"))).alias(
            "auc"
        ),
    )


def fold_summary(scores: DataFrame) -> DataFrame:
    """Per fold of (fold, label, score) rows: rows, positives and the exact AUC."""
    sizes = scores.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("label").cast("long")).alias("n_sold")
    )
    return sizes.join(roc_auc(scores), "fold").select(F.col("fold").cast("int"), "n_rows", "n_sold", "auc")


def calibration(scores: DataFrame, groups: DataFrame, by: str = "search_term") -> DataFrame:
    """Per group: rows, observed share of label 1, and mean predicted probability.

    ``scores`` holds page_id, pos, label, score; ``groups`` maps page_id, pos to ``by``.
    """
    joined = scores.join(groups.select("page_id", "pos", by), ["page_id", "pos"])
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("label").alias("observed_rate"),
        F.avg("score").alias("mean_score"),
    )
