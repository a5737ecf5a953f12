"""Folds and ROC evaluation over cleaned listings.

The ROC jobs here score listings with a fixed, model-free stand-in score so
that curves and areas are exactly reproducible; the same operators evaluate
model scores in :mod:`gavel.plans.training`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import evaluate as ev
from gavel.plans.common import CLEAN_SQL, PAGES_SQL, cleaned, with_ctes
from gavel.session import new_run_dir

N_GRID = 100


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten test folds per class, contiguous in (page_id, pos) order."""
    clean = cleaned(spark, tables_dir).select("page_id", "pos", "sold_ind")
    return ev.stratified_folds(clean, k=10).select("page_id", "pos", "sold_ind", "fold")


def stratified_folds_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three test folds per class, as used for the ROC figure."""
    clean = cleaned(spark, tables_dir).select("page_id", "pos", "sold_ind")
    return ev.stratified_folds(clean, k=3).select("page_id", "pos", "sold_ind", "fold")


def _folds_sql(k: int, extra: str = "") -> str:
    return with_ctes(PAGES_SQL, CLEAN_SQL) + f""",
ranked AS (
  SELECT page_id, pos, sold_ind,{extra}
         row_number() OVER (PARTITION BY sold_ind ORDER BY page_id, pos) - 1 AS r,
         count(*) OVER (PARTITION BY sold_ind) AS n
  FROM clean
),
sized AS (SELECT *, n // {k} AS q, n % {k} AS m FROM ranked)
SELECT page_id, pos, sold_ind,{extra}
       CAST(CASE WHEN r < m * (q + 1) THEN r // (q + 1) ELSE m + (r - m * (q + 1)) // q END AS INTEGER) AS fold
FROM sized
"""


FOLDS_SQL = _folds_sql(10)
FOLDS_THREE_SQL = _folds_sql(3)

# Stand-in scores over three folds, shared by the ROC reference queries.
STAND_IN_SQL = _folds_sql(3, " ad_title, price,")

ROC_POINTS_SQL = f"""
WITH folded AS ({STAND_IN_SQL}),
scores AS (
  SELECT fold, CAST(sold_ind AS INTEGER) AS label,
         CAST(1000 - price + CASE WHEN contains(ad_title, 'new') THEN 500 ELSE 0 END AS DOUBLE) / 1500 AS score
  FROM folded
),
totals AS (SELECT fold, sum(label) AS n_pos, sum(1 - label) AS n_neg FROM scores GROUP BY fold),
collapsed AS (SELECT fold, score, sum(label) AS pos, sum(1 - label) AS neg FROM scores GROUP BY fold, score),
points AS (
  SELECT c.fold, score, pos, neg, n_pos, n_neg,
         row_number() OVER (PARTITION BY c.fold ORDER BY score DESC) AS point_index,
         sum(pos) OVER (PARTITION BY c.fold ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY c.fold ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM collapsed c JOIN totals t USING (fold)
),
curve AS (
  SELECT fold, 0 AS point_index, CAST(NULL AS DOUBLE) AS threshold, 0 AS fp, 0 AS tp, n_pos, n_neg FROM totals
  UNION ALL
  SELECT fold, point_index, score, fp, tp, n_pos, n_neg FROM points
),
rates AS (
  SELECT fold, CAST(point_index AS INTEGER) AS point_index, threshold, CAST(fp AS BIGINT) AS fp,
         CAST(tp AS BIGINT) AS tp,
         CASE WHEN n_pos > 0 AND n_neg > 0 THEN fp / CAST(n_neg AS DOUBLE) END AS fpr,
         CASE WHEN n_pos > 0 AND n_neg > 0 THEN tp / CAST(n_pos AS DOUBLE) END AS tpr
  FROM curve
),
aucs AS (
  SELECT fold, sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) AS auc
  FROM (SELECT fold, fpr, tpr,
               lag(fpr) OVER (PARTITION BY fold ORDER BY point_index) AS prev_fpr,
               lag(tpr) OVER (PARTITION BY fold ORDER BY point_index) AS prev_tpr
        FROM rates)
  GROUP BY fold
),
grid AS (
  SELECT g, CASE WHEN g = {N_GRID - 1} THEN CAST(1 AS DOUBLE) ELSE g * (CAST(1 AS DOUBLE) / {N_GRID - 1}) END AS gx
  FROM range({N_GRID}) t(g)
),
interp AS (
  SELECT f.fold, CAST(g AS INTEGER) AS grid_index, gx AS fpr,
         coalesce(
           (SELECT max(tpr) FROM rates r WHERE r.fold = f.fold AND r.fpr = gx),
           (SELECT lo_y + (hi_y - lo_y) / (hi_x - lo_x) * (gx - lo_x)
            FROM (SELECT
                    (SELECT max(fpr) FROM rates r WHERE r.fold = f.fold AND r.fpr < gx) AS lo_x,
                    (SELECT min(fpr) FROM rates r WHERE r.fold = f.fold AND r.fpr > gx) AS hi_x) b,
                 LATERAL (SELECT max(tpr) AS lo_y FROM rates r WHERE r.fold = f.fold AND r.fpr = b.lo_x) l,
                 LATERAL (SELECT min(tpr) AS hi_y FROM rates r WHERE r.fold = f.fold AND r.fpr = b.hi_x) h)
         ) AS tpr
  FROM (SELECT DISTINCT fold FROM rates) f, grid
),
mean_curve AS (
  SELECT grid_index, fpr,
         CASE WHEN grid_index = 0 THEN 0.0 WHEN grid_index = {N_GRID - 1} THEN 1.0 ELSE avg(tpr) END AS mean_tpr
  FROM interp GROUP BY grid_index, fpr
),
mean_area AS (
  SELECT sum((fpr - pf) * (mean_tpr + pt) / 2) AS mean_auc
  FROM (SELECT fpr, mean_tpr, lag(fpr) OVER (ORDER BY grid_index) AS pf,
               lag(mean_tpr) OVER (ORDER BY grid_index) AS pt FROM mean_curve)
)"""

ROC_CURVE_SQL = ROC_POINTS_SQL + "\nSELECT fold, point_index, threshold, fp, tp, fpr, tpr FROM rates"
ROC_AUC_SQL = ROC_POINTS_SQL + "\nSELECT fold, auc FROM aucs"
CV_AUC_SQL = ROC_POINTS_SQL + "\nSELECT CAST(count(*) AS INTEGER) AS n_folds, avg(auc) AS cv_auc FROM aucs"
INTERPOLATED_ROC_SQL = ROC_POINTS_SQL + "\nSELECT fold, grid_index, fpr, tpr FROM interp"
MEAN_ROC_SQL = ROC_POINTS_SQL + "\nSELECT grid_index, fpr, mean_tpr FROM mean_curve"
MEAN_ROC_AUC_SQL = ROC_POINTS_SQL + "\nSELECT mean_auc FROM mean_area"
ROC_REPORT_SQL = ROC_POINTS_SQL + """
SELECT 'fold_' || CAST(fold AS VARCHAR) AS series, point_index, fpr, tpr, auc FROM rates JOIN aucs USING (fold)
UNION ALL SELECT 'chance', 0, 0.0, 0.0, CAST(NULL AS DOUBLE)
UNION ALL SELECT 'chance', 1, 1.0, 1.0, CAST(NULL AS DOUBLE)
UNION ALL SELECT 'mean', grid_index, fpr, mean_tpr, (SELECT mean_auc FROM mean_area) FROM mean_curve
"""


def stand_in_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.stand_in_scores(cleaned(spark, tables_dir), k=3)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold ROC points of the stand-in score, from the origin down the scores."""
    return ev.roc_curve(stand_in_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under each fold's ROC curve of the stand-in score."""
    return ev.roc_auc(stand_in_scores(spark, tables_dir))


def cv_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of the three per-fold areas."""
    return ev.cv_auc(roc_auc(spark, tables_dir))


def interpolate_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fold's curve resampled on the 100-point false-positive-rate grid."""
    return ev.interpolate_roc(roc_curve(spark, tables_dir), N_GRID)


def mean_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean resampled curve over the folds, ends pinned to 0 and 1."""
    return ev.mean_roc(interpolate_roc(spark, tables_dir), N_GRID)


def mean_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the mean curve."""
    return ev.mean_roc_auc(mean_roc(spark, tables_dir))


def roc_report_tables(scores: DataFrame, n_grid: int = N_GRID) -> DataFrame:
    """The ROC figure content for any (fold, label, score) table."""
    points = ev.roc_points(scores).checkpoint(eager=True)
    curve = ev.roc_curve_from_points(points)
    aucs = ev.roc_auc_from_points(points)
    mean = ev.mean_roc(ev.interpolate_roc(curve, n_grid), n_grid)
    return ev.roc_report(curve, aucs, mean, ev.mean_roc_auc(mean))


def roc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold curves with their areas, the chance diagonal, and the mean curve with its area.

    The report is written to a fresh run folder and returned from there.
    """
    report = roc_report_tables(stand_in_scores(spark, tables_dir))
    out = new_run_dir(spark, "roc_report", tables_dir) + "/roc_report"
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold AUC of the stand-in score from binned scores."""
    return ev.approx_roc_auc(stand_in_scores(spark, tables_dir))
