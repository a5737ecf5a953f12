"""The sale model: a title vectoriser stage plus MLlib gradient-boosted trees.

The bundle is a ``PipelineModel`` of two stages: :class:`TitleVectorizerModel`
(the frozen, ordered lexicon) and a ``GBTClassificationModel``. Scoring a
table is one ``transform``; nothing is collected but the lexicon while
fitting, which is bounded by the frequency band.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.text import normalize_title
from gavel.operators.boosting import fit_boosted_trees
from gavel.operators.features import feature_array
from gavel.operators.lexicon import DEFAULT_MAX_TERMS, collect_lexicon, select_lexicon

# Boosting settings of the train mode: 150 trees of depth 5, at least 10 rows
# per leaf, learning rate 0.1. The seed makes fits repeatable.
SALE_MODEL_SETTINGS = {"maxIter": 150, "maxDepth": 5, "minInstancesPerNode": 10, "stepSize": 0.1}
SEED = 20160101
# Price is the one continuous feature; finer bins let splits follow it closely.
MAX_BINS = 128

# Familiar gradient-boosting argument names and their MLlib counterparts.
PARAM_ALIASES = {
    "n_estimators": "maxIter",
    "max_depth": "maxDepth",
    "min_samples_leaf": "minInstancesPerNode",
    "learning_rate": "stepSize",
    "subsample": "subsamplingRate",
    "max_features": "featureSubsetStrategy",
    "random_state": "seed",
}


def _session() -> SparkSession:
    """The session of the calling thread (worker threads have no active one of their own)."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


class BundleNotFound(FileNotFoundError):
    """No trained bundle is stored at the given place."""


class _VectorizerParams(HasInputCol, HasOutputCol):
    priceCol = Param(Params._dummy(), "priceCol", "integer price column", TypeConverters.toString)
    normalize = Param(
        Params._dummy(), "normalize", "normalise the title before matching words", TypeConverters.toBoolean
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="ad_title", outputCol="features", priceCol="price", normalize=False)

    def features_column(self, dataset: DataFrame, lexicon: Sequence[str]):
        title = F.col(self.getInputCol())
        if self.getOrDefault(self.normalize):
            title = normalize_title(title)
        return array_to_vector(feature_array(F.col(self.getOrDefault(self.priceCol)), title, lexicon))


class TitleVectorizerModel(Model, _VectorizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Price and word-presence features from a frozen, ordered lexicon."""

    lexicon = Param(Params._dummy(), "lexicon", "ordered words of the lexicon", TypeConverters.toListString)

    def __init__(self, lexicon: Sequence[str] | None = None, **kwargs) -> None:
        super().__init__()
        self._setDefault(lexicon=[])
        if lexicon is not None:
            self._set(lexicon=list(lexicon))
        if kwargs:
            self._set(**kwargs)

    def getLexicon(self) -> list[str]:
        return list(self.getOrDefault(self.lexicon))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.features_column(dataset, self.getLexicon()))


class TitleVectorizer(Estimator, _VectorizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the frequency-band lexicon from cleaned listings (normalised titles)."""

    tfMin = Param(Params._dummy(), "tfMin", "lower band edge, share of listings", TypeConverters.toFloat)
    tfMax = Param(Params._dummy(), "tfMax", "upper band edge, share of listings", TypeConverters.toFloat)
    maxTerms = Param(Params._dummy(), "maxTerms", "refuse larger lexicons", TypeConverters.toInt)

    def __init__(self, tfMin: float = 0.01, tfMax: float = 0.9, maxTerms: int = DEFAULT_MAX_TERMS, **kwargs) -> None:
        super().__init__()
        self._set(tfMin=tfMin, tfMax=tfMax, maxTerms=maxTerms)
        if kwargs:
            self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> TitleVectorizerModel:
        titles = dataset.select(F.col(self.getInputCol()).alias("ad_title"))
        lexicon = select_lexicon(titles, self.getOrDefault(self.tfMin), self.getOrDefault(self.tfMax))
        terms = collect_lexicon(lexicon, self.getOrDefault(self.maxTerms))
        return TitleVectorizerModel(
            lexicon=terms,
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            priceCol=self.getOrDefault(self.priceCol),
            normalize=self.getOrDefault(self.normalize),
        )


def classifier(**params) -> GBTClassifier:
    """The boosted-tree classifier with the train mode's settings, overridable.

    Accepts MLlib parameter names or the familiar aliases in PARAM_ALIASES.
    """
    settings = {**SALE_MODEL_SETTINGS, "seed": SEED, "maxBins": MAX_BINS}
    for name, value in params.items():
        settings[PARAM_ALIASES.get(name, name)] = value
    return GBTClassifier(featuresCol="features", labelCol="label", **settings)


def labelled(clean: DataFrame) -> DataFrame:
    """Cleaned listings with the 0/1 label the classifier learns."""
    return clean.withColumn("label", F.col("sold_ind").cast("double"))


# A fit's partitions hold at least the first and at most the second number of rows.
MIN_PARTITION_ROWS = 2_000
MAX_PARTITION_ROWS = 100_000


def training_partitions(n_rows: int, cores: int, concurrent_fits: int = 1) -> int:
    """How many partitions a training table of ``n_rows`` gets.

    Its size decides. Only while partitions would stay above ``MIN_PARTITION_ROWS``
    does a fit's share of the cores raise the number; it never lowers it.
    """
    share = max(1, cores // max(1, concurrent_fits))
    return max(1, -(-n_rows // MAX_PARTITION_ROWS), min(share, -(-n_rows // MIN_PARTITION_ROWS)))


def spread(df: DataFrame, concurrent_fits: int = 1) -> DataFrame:
    """Size a training table's partitions to its rows.

    Every boosting round is a few Spark jobs over all partitions: a large
    table in a few files would leave cores idle, while a small table in many
    partitions pays task overhead in each of the 150 rounds.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = training_partitions(df.count(), cores, concurrent_fits)
    current = df.rdd.getNumPartitions()
    if current < target:
        return df.repartition(target)
    if current > target:
        return df.coalesce(target)
    return df


def _grows_together(learner: GBTClassifier) -> bool:
    """Whether :func:`fit_boosted_trees` knows these settings."""
    plain = learner.getSubsamplingRate() == 1 and learner.getFeatureSubsetStrategy() in ("all", "1.0")
    return plain and learner.getMinInfoGain() == 0 and learner.getMinWeightFractionPerNode() == 0


def fit_classifier(rows: DataFrame, concurrent_fits: int = 1, **params):
    """Fit the classifier on ``features`` (vector) and ``label``, one row per listing.

    Listings alike in both always share a leaf, so each such group becomes one row
    weighted by its size. The trees are those of the single listings, and a fit's time
    follows the distinct rows, which grow more slowly than the table. Settings that
    :func:`fit_boosted_trees` does not know, such as a subsample for every tree, are
    left to MLlib and the single listings.
    """
    learner = classifier(**params)
    if not _grows_together(learner):
        return learner.fit(spread(rows, concurrent_fits))
    groups = rows.groupBy(vector_to_array("features").alias("features"), "label").agg(F.array(F.count("*")).alias("weights"))
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_boosted_trees(spread(groups, concurrent_fits), learner)[0]
    finally:
        groups.unpersist()


def train_classifier(features: DataFrame, **params):
    """Fit the classifier on assembled rows (``features`` array<double>, ``label``)."""
    return fit_classifier(features.withColumn("features", array_to_vector("features")), **params)


def fit_sale_model(
    clean: DataFrame, tf_min: float = 0.04, tf_max: float = 0.8, concurrent_fits: int = 1, **params
) -> PipelineModel:
    """Learn the lexicon and fit the classifier on cleaned listings.

    ``concurrent_fits`` tells how many fits share the cluster at once, which
    decides how widely this one spreads its rows.
    """
    vectorizer = TitleVectorizer(tfMin=tf_min, tfMax=tf_max).fit(clean)
    rows = vectorizer.transform(labelled(clean)).select("features", "label")
    return PipelineModel([vectorizer, fit_classifier(rows, concurrent_fits, **params)])


def bundle_lexicon(model: PipelineModel) -> list[str]:
    return model.stages[0].getLexicon()


def sold_probability(scored: DataFrame, name: str = "sold_probability") -> DataFrame:
    """Replace MLlib's output columns by the probability of the sold class."""
    prob = vector_to_array("probability")[1]
    return scored.withColumn(name, prob).drop("rawPrediction", "probability", "prediction")


def score_listings(model: PipelineModel, listings: DataFrame, normalize: bool = False) -> DataFrame:
    """Probability of a sale for each row (columns ad_title and integer price).

    By default the title is matched as given, without normalisation, which is
    how the bundle scores single ads; ``normalize=True`` is the repaired form.
    """
    vectorizer = model.stages[0].copy({model.stages[0].normalize: normalize})
    scored = model.stages[1].transform(vectorizer.transform(listings))
    return sold_probability(scored).drop("features")


def best_asking_prices(model: PipelineModel, requests: DataFrame, tenths: Sequence[int] = range(5, 16)) -> DataFrame:
    """For each request, the price with the highest expected income among tenths of its own.

    ``requests``: request_id, ad_title and integer price, 1 or more. Prices are rounded down;
    those below 1 or beyond the 64-bit range are left out. Expected income is price times
    probability of a sale; of equal ones the lowest price wins. A request's candidates are
    compared where they are scored, and one row of it is shuffled.
    """
    exact = F.col("price").cast("decimal(20,0)")
    candidates = F.array(*(F.floor(exact * F.lit(t) / 10).cast("decimal(23,0)") for t in tenths))
    usable = F.filter(candidates, lambda p: (p >= 1) & (p <= (1 << 63) - 1))
    offers = requests.select(
        "request_id", "ad_title", F.col("price").alias("asked"), F.explode(F.array_distinct(usable).cast("array<long>")).alias("price")
    )
    scored = score_listings(model, offers).withColumnRenamed("sold_probability", "p")
    best = F.max(F.struct(F.col("price") * F.col("p"), -F.col("price"), "price", "p")).alias("best")
    own = F.max(F.when(F.col("price") == F.col("asked"), F.col("p"))).alias("asked_probability")
    return scored.groupBy("request_id", F.col("asked").alias("asked_price")).agg(own, best).select(
        "request_id",
        "asked_price",
        "asked_probability",
        F.col("best.price").alias("best_price"),
        F.col("best.p").alias("best_probability"),
    )


def feature_importances(model: PipelineModel) -> DataFrame:
    """Importance of every feature slot, named 'price' or 'has_<word>'."""
    spark = _session()
    names = ["price"] + [f"has_{t}" for t in bundle_lexicon(model)]
    values = model.stages[1].featureImportances.toArray().tolist()
    rows = [(i, n, float(values[i]) if i < len(values) else 0.0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double")


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """The k most important slots (ties: smaller index), ranked from 1."""
    from pyspark.sql import Window

    order = [F.desc("importance"), F.asc("feature_index")]
    top = importances.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


# ---------------------------------------------------------------- bundles

_MARKER = "_committed"


def _new_version(store: str) -> tuple[str, str]:
    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return version, f"{store.rstrip('/')}/{version}"


def _commit(spark: SparkSession, path: str, version: str) -> None:
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(f"{path}/{_MARKER}")


def save_bundle(model: PipelineModel, store: str) -> str:
    """Store the bundle as the newest version of ``store`` and return its path.

    Every save writes a new version folder and commits it with a marker last,
    so loaders never see a half-written bundle and the newest committed
    version replaces earlier ones for every reader.
    """
    spark = _session()
    version, path = _new_version(store)
    model.write().save(path)
    _commit(spark, path, version)
    return path


def save_table_version(df: DataFrame, store: str) -> str:
    """Write ``df`` as the newest committed version of a table store."""
    version, path = _new_version(store)
    df.write.mode("errorifexists").parquet(f"{path}/data")
    _commit(df.sparkSession, path, version)
    return f"{path}/data"


def latest_table(spark: SparkSession, store: str) -> DataFrame:
    """The newest committed version of a table store (BundleNotFound if none)."""
    return spark.read.parquet(latest_bundle_path(spark, store) + "/data")


def latest_bundle_path(spark: SparkSession, store: str) -> str:
    """Path of the newest committed bundle of ``store``."""
    try:
        newest = spark.read.text(f"{store.rstrip('/')}/*/{_MARKER}").agg(F.max("value")).first()[0]
    except AnalysisException:
        newest = None
    if not newest:
        raise BundleNotFound(f"no trained sale model at {store}; run the training job first")
    return f"{store.rstrip('/')}/{newest}"


def load_bundle(spark: SparkSession, store: str) -> PipelineModel:
    """Restore the newest bundle, or explain that training is needed."""
    return PipelineModel.load(latest_bundle_path(spark, store))


# ---------------------------------------------------------------- cross-validation


def fit_on_folds(
    folded: DataFrame, k: int, parallelism: int = 4, fold_col: str = "fold", estimator=None, **params
) -> list:
    """Fit one classifier per fold on the rows of the other folds.

    ``folded`` holds ``features`` (vector), ``label`` and ``fold_col``. The boosted
    trees of all folds grow together, each level of all of them in one Spark job.
    ``estimator`` replaces them by any MLlib classifier that outputs a ``probability``
    column; its fits are independent jobs, of which a small pool submits several at once.
    """
    learner = classifier(**params)
    if estimator is None and _grows_together(learner):
        others = F.array(*[F.count_if(F.col(fold_col) != i) for i in range(k)])
        groups = folded.groupBy(vector_to_array("features").alias("features"), "label").agg(others.alias("weights"))
        groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_boosted_trees(groups, learner, k)
        finally:
            groups.unpersist()

    def fit(i: int):
        others = folded.where(F.col(fold_col) != i)
        if estimator is not None:
            return estimator.copy().fit(others)
        return fit_classifier(others.select("features", "label"), min(parallelism, k), **params)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return list(pool.map(fit, range(k)))


def out_of_fold_scores(
    clean: DataFrame,
    terms: Sequence[str],
    k: int = 10,
    parallelism: int = 4,
    folds: DataFrame | None = None,
    estimator=None,
    **params,
) -> DataFrame:
    """Score every listing with a model fitted on the other k - 1 folds.

    Features use one shared lexicon (``terms``), learnt from all rows. Each
    row is scored exactly once, by the model of its own fold, which never saw
    it. Output: page_id, pos, fold, label, score.
    """
    from gavel.operators.evaluate import stratified_folds

    folded = folds if folds is not None else stratified_folds(clean, k=k)
    vectorizer = TitleVectorizerModel(lexicon=list(terms))
    data = vectorizer.transform(labelled(folded)).select("page_id", "pos", "fold", "label", "features")
    data = spread(data, min(parallelism, k)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_on_folds(data, k, parallelism, estimator=estimator, **params)
        parts = [
            sold_probability(m.transform(data.where(F.col("fold") == i)), "score").select(
                "page_id", "pos", "fold", "label", "score"
            )
            for i, m in enumerate(models)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # Materialise before the cached input is released.
        return out.checkpoint(eager=True)
    finally:
        data.unpersist()


def learning_curve(model, held_out: DataFrame) -> DataFrame:
    """Held-out AUC of the first t trees of a fitted classifier, for every t.

    ``held_out`` holds ``features`` (vector) and ``label``. Rows with equal features
    score alike, so they are counted by class first. The margin of the first t trees
    is a running sum of weighted per-tree predictions, and AUC depends only on the
    order of scores, so every t is scored from one pass. Output: n_trees, auc.
    """
    from gavel.operators.evaluate import roc_auc_from_points, roc_points_of_counts

    y = F.col("label").cast("long")
    alike = held_out.groupBy(vector_to_array("features").alias("features")).agg(
        F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")
    )
    scored = alike.withColumn("features", array_to_vector("features"))
    for i, tree in enumerate(model.trees):
        scored = tree.copy().setFeaturesCol("features").setPredictionCol(f"_t{i}").transform(scored)
    contributions = F.array(*[F.col(f"_t{i}") * F.lit(float(w)) for i, w in enumerate(model.treeWeights)])
    # Starts with the margin of no tree.
    margins = F.aggregate(
        contributions, F.array(F.lit(0.0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    )
    per_t = scored.select("pos", "neg", F.posexplode(margins).alias("fold", "score")).where("fold > 0")
    return roc_auc_from_points(roc_points_of_counts(per_t)).select(F.col("fold").alias("n_trees"), "auc")


def rolling_holdout(listings: DataFrame, parallelism: int = 4, **params) -> DataFrame:
    """For each period, the held-out AUC of a model fitted on all earlier periods.

    ``listings``: ad_title (normalised), price, sold_ind, a number ``period``, and ``first``,
    whether no earlier period has the same listing. Rows are distinct within a period, so
    the first appearances before a period are its training side without repeats. One row
    per period: period, n_train, n_test, n_test_sold and test_auc, which is null where a
    side lacks sold or unsold listings.
    """
    from gavel.operators.evaluate import roc_auc

    sizes = listings.groupBy("period").agg(
        F.count("*").alias("n_test"), F.count_if("sold_ind").alias("n_test_sold"),
        F.count_if("first").alias("new"), F.count_if(F.col("first") & F.col("sold_ind")).alias("new_sold"),
    )
    n_train = n_train_sold = 0
    rows, fitted = [], []
    for r in sizes.orderBy("period").collect():
        rows.append((r["period"], n_train, r["n_test"], r["n_test_sold"]))
        if 0 < n_train_sold < n_train and 0 < r["n_test_sold"] < r["n_test"]:
            fitted.append(r["period"])
        n_train, n_train_sold = n_train + r["new"], n_train_sold + r["new_sold"]

    def earlier(period: int):
        return F.col("first") & (F.col("period") < period)

    def score(period: int, model: PipelineModel) -> DataFrame:
        scored = score_listings(model, listings.where(F.col("period") == period))
        label = F.col("sold_ind").cast("int").alias("label")
        return scored.select(F.col("period").alias("fold"), label, F.col("sold_probability").alias("score"))

    spark = listings.sparkSession
    result = spark.createDataFrame(rows, "period int, n_train long, n_test long, n_test_sold long")
    if not fitted:
        return result.withColumn("test_auc", F.lit(None).cast("double"))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        learn = lambda period: TitleVectorizer(tfMin=0.04, tfMax=0.8).fit(listings.where(earlier(period)))
        vectorizers = list(pool.map(learn, fitted))
    learner = classifier(**params)
    if _grows_together(learner):
        # Features of all periods' words; each model only knows those of its own lexicon.
        words = sorted({word for v in vectorizers for word in v.getLexicon()})
        place = {word: i for i, word in enumerate(words)}
        rows = TitleVectorizerModel(lexicon=words).transform(labelled(listings.where("first")))
        sides = F.array(*[F.count_if(earlier(period)) for period in fitted])
        groups = rows.groupBy(vector_to_array("features").alias("features"), "label").agg(sides.alias("weights"))
        groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
        known = [[place[word] for word in v.getLexicon()] for v in vectorizers]
        trees = fit_boosted_trees(groups, learner, len(fitted), known)
        groups.unpersist()
    else:
        trees = [
            fit_classifier(v.transform(labelled(listings.where(earlier(period)))).select("features", "label"), **params)
            for period, v in zip(fitted, vectorizers)
        ]
    models = [PipelineModel([v, t]) for v, t in zip(vectorizers, trees)]
    scores = reduce(DataFrame.unionByName, map(score, fitted, models))
    aucs = roc_auc(scores.checkpoint(eager=True)).select(F.col("fold").alias("period"), F.col("auc").alias("test_auc"))
    return result.join(aucs, "period", "left")


def holdout_evaluation(model: PipelineModel, train_clean: DataFrame, test_clean: DataFrame) -> DataFrame:
    """One row: n_train, n_test, n_test_sold and the test side's AUC under ``model``.

    Test listings are scored with the model's own (training) lexicon.
    """
    from gavel.operators.evaluate import roc_auc

    scored = score_listings(model, test_clean).select(
        F.lit(0).alias("fold"), F.col("sold_ind").cast("int").alias("label"), F.col("sold_probability").alias("score")
    )
    auc = roc_auc(scored).select(F.first("auc")).scalar()
    n_train = train_clean.select(F.count(F.lit(1))).scalar()
    return test_clean.agg(F.count(F.lit(1)).alias("n_test"), F.count_if("sold_ind").alias("n_test_sold")).select(
        n_train.alias("n_train"), "n_test", "n_test_sold", auc.alias("test_auc")
    )
