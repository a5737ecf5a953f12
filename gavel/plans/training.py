"""The train and score modes, cross-validation and model reports.

Training reads all stored pages, sets misaligned pages aside, cleans the
listings once into a run folder (cutting lineage for the eleven fits that
reuse them), learns the lexicon, fits and saves the bundle, and only then
cross-validates. Reports on "the trained model" use the bundle trained on the
pages stored now and train it first when there is none; scoring uses the newest
bundle and fails without one.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators import evaluate as ev
from gavel.operators import model as M
from gavel.operators import parse
from gavel.operators.auctions import latest_auctions
from gavel.operators.clean import cast_listing_numbers, normalize_titles
from gavel.operators.clean import clean_listings as clean_ops_listings
from gavel.operators.features import rejected_requests, valid_requests
from gavel.functions.time import utc_day, utc_instant
from gavel.plans.common import TRAIN_BAND, cleaned, pages
from gavel.plans.evaluation import roc_report_tables
from gavel.session import ensure_checkpoint_dir, model_store, new_run_dir, table_state
from gavel.sources.tables import read_auction_lots, read_score_requests

log = logging.getLogger(__name__)

N_FOLDS = 10
ROC_FOLDS = 3
FIT_PARALLELISM = 10
# Fetch-time boundary of the hold-out evaluation: train before, test from then on.
HOLDOUT_START = "2026-06-01 00:00:00"


def _materialize(df: DataFrame, path: str, schema=None) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _clean_once(spark: SparkSession, tables_dir: str, out_dir: str, search_term: str | None = None) -> DataFrame:
    """Write the cleaned listings once; the many fits read that table."""
    clean = cleaned(spark, tables_dir, search_term)
    return _materialize(clean, out_dir + "/clean_listings", schemas.CLEAN_LISTINGS)


def _term_suffix(search_term: str | None) -> str:
    return "" if search_term is None else "-" + hashlib.sha1(search_term.encode()).hexdigest()[:12]


def bundle_store(spark: SparkSession, tables_dir: str, search_term: str | None = None) -> str:
    """Where the bundles trained on all listings, or on one search term's, are kept."""
    return model_store(spark, tables_dir, "sale_model" + _term_suffix(search_term))


def _present_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A store for results that hold only for the pages stored now."""
    return model_store(spark, tables_dir, f"{name}-{table_state(spark, tables_dir + '/result_pages.parquet')}")


def _save(spark: SparkSession, tables_dir: str, model: PipelineModel, search_term: str | None = None) -> str:
    """Store a bundle and note that it was trained on the pages stored now."""
    path = M.save_bundle(model, bundle_store(spark, tables_dir, search_term))
    if search_term is None:
        note = spark.createDataFrame([(path,)], "bundle_path string")
        M.save_table_version(note, _present_store(spark, tables_dir, "present_bundle"))
    return path


def train_and_save(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the sale model on all cleaned listings and save it as the newest bundle."""
    out_dir = out_dir or new_run_dir(spark, "fit_sale_model", tables_dir)
    clean = _clean_once(spark, tables_dir, out_dir)
    model = M.fit_sale_model(clean, *TRAIN_BAND)
    return model, _save(spark, tables_dir, model)


def sale_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model of all listings stored now, trained when no stored bundle is."""
    try:
        note = M.latest_table(spark, _present_store(spark, tables_dir, "present_bundle"))
        return PipelineModel.load(note.first()["bundle_path"])
    except M.BundleNotFound:
        log.info("no sale model of the pages now in %s yet; training one", tables_dir)
        return train_and_save(spark, tables_dir)[0]


def train_sale_model(spark: SparkSession, tables_dir: str, search_term: str | None = None) -> DataFrame:
    """The train mode over all stored pages, or over those of one search term.

    Quarantines misaligned pages, cleans, learns the 4%-80% lexicon, fits the
    150-tree model, saves the bundle, then fits one model per fold of ten
    stratified folds and reports the mean held-out AUC. The ten most important
    features and the out-of-fold scores are written beside the summary. A
    search term's bundle is stored apart from that of all listings.
    Returns one row: n_listings, n_sold, n_terms, cv_auc.
    """
    out_dir = new_run_dir(spark, "train_sale_model", tables_dir)
    parse.quarantined_pages(pages(spark, tables_dir, search_term)).write.parquet(out_dir + "/quarantined_pages")
    clean = _clean_once(spark, tables_dir, out_dir, search_term)
    save = lambda model: _save(spark, tables_dir, model, search_term)
    return _train(clean, save, _oof_store(spark, tables_dir, N_FOLDS) + _term_suffix(search_term), out_dir)


def _train(clean: DataFrame, save: Callable[[PipelineModel], str], oof_store: str, out_dir: str) -> DataFrame:
    """Fit and save a model of the listings, then cross-validate its settings; one row of the result's figures."""
    spark = clean.sparkSession
    model = M.fit_sale_model(clean, *TRAIN_BAND)
    bundle = save(model)
    terms = M.bundle_lexicon(model)
    top = M.top_features(M.feature_importances(model))
    top.write.parquet(out_dir + "/top_features")
    for row in top.orderBy("rank").collect():
        log.info("feature %2d %-24s %.4f", row["rank"], row["feature"], row["importance"])
    oof = M.out_of_fold_scores(clean, terms, k=N_FOLDS, parallelism=FIT_PARALLELISM)
    aucs = ev.roc_auc(spark.read.parquet(M.save_table_version(oof, oof_store)))
    summary = clean.agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_if("sold_ind").alias("n_sold")
    ).select(
        "n_listings",
        "n_sold",
        F.lit(len(terms)).cast("int").alias("n_terms"),
        aucs.select(F.avg("auc")).scalar().alias("cv_auc"),
    )
    result = _materialize(summary, out_dir + "/summary")
    log.info("saved %s; summary in %s", bundle, out_dir)
    return result


def train_asking_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train mode on the prices that sellers asked, which is what scoring sees.

    A training row is an auction in its latest state. Auctions without a known asking price
    are left out and counted in ``n_unpriced``. The bundle is stored apart from that of
    :func:`train_sale_model`. Fails with fewer than ten sold or ten unsold auctions.
    """
    out_dir = new_run_dir(spark, "train_asking_price_model", tables_dir)
    auctions = latest_auctions(parse.whole_listings(pages(spark, tables_dir)))
    asked = auctions.join(read_auction_lots(spark, tables_dir).dropDuplicates(["lot_id"]), "lot_id", "left")
    # Auctions are told apart and ordered by lot number, in place of a page and a position.
    rows = normalize_titles(asked).select(
        F.col("lot_id").alias("page_id"), F.lit(0).alias("pos"), "search_term", "ad_title", F.col("asking_price").alias("price"), "sold_ind"
    )
    known = _materialize(rows, out_dir + "/auctions", schemas.CLEAN_LISTINGS)
    priced = known.where(F.col("price").isNotNull())
    ev.require_rows(priced, N_FOLDS)
    store = model_store(spark, tables_dir, "asking_price_model")
    summary = _train(priced, lambda model: M.save_bundle(model, store), store + "_out_of_fold_scores", out_dir)
    n_unpriced = known.where(F.col("price").isNull()).select(F.count("*")).scalar()
    return summary.select(n_unpriced.alias("n_unpriced"), "*")


def train_keyword_model(spark: SparkSession, tables_dir: str, search_term: str = "fountain+pen") -> DataFrame:
    """The train mode on the pages of one search term: search_term and the summary of :func:`train_sale_model`."""
    summary = train_sale_model(spark, tables_dir, search_term)
    return summary.select(F.lit(search_term).alias("search_term"), "*")


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 150-tree classifier on the assembled features; one row per tree.

    Columns: tree_index, weight, n_nodes, depth.
    """
    out_dir = new_run_dir(spark, "train_classifier", tables_dir)
    clean = _clean_once(spark, tables_dir, out_dir)
    model = M.fit_sale_model(clean, *TRAIN_BAND)
    gbt = model.stages[1]
    rows = [(i, float(w), t.numNodes, t.depth) for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, "tree_index int, weight double, n_nodes int, depth int")


def _bundle_summary(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    gbt = model.stages[1]
    terms = M.bundle_lexicon(model)
    return spark.createDataFrame(
        [(path, len(terms), terms, gbt.getNumTrees, gbt.numFeatures)],
        "bundle_path string, n_terms int, lexicon array<string>, n_trees int, n_features int",
    )


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the sale model and store it with its lexicon as the newest bundle."""
    model, path = train_and_save(spark, tables_dir)
    return _bundle_summary(spark, model, path)


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the newest bundle and describe it; raises BundleNotFound when none was trained."""
    path = M.latest_bundle_path(spark, bundle_store(spark, tables_dir))
    return _bundle_summary(spark, PipelineModel.load(path), path)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every feature slot of the trained sale model."""
    return M.feature_importances(sale_model(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important features of the trained sale model."""
    return M.top_features(M.feature_importances(sale_model(spark, tables_dir)))


def _oof_store(spark: SparkSession, tables_dir: str, k: int) -> str:
    return _present_store(spark, tables_dir, f"out_of_fold_scores_k{k}")


def _oof(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    """Out-of-fold scores of k folds: the newest stored version, or computed and stored.

    The scores only depend on the tables and the fixed settings, so every
    report built on them reads one stored table instead of refitting k models.
    """
    store = _oof_store(spark, tables_dir, k)
    try:
        return M.latest_table(spark, store)
    except M.BundleNotFound:
        out_dir = new_run_dir(spark, f"out_of_fold_{k}", tables_dir)
        clean = _clean_once(spark, tables_dir, out_dir)
        terms = M.TitleVectorizer(tfMin=TRAIN_BAND[0], tfMax=TRAIN_BAND[1]).fit(clean).getLexicon()
        oof = M.out_of_fold_scores(clean, terms, k=k, parallelism=FIT_PARALLELISM)
        return spark.read.parquet(M.save_table_version(oof, store))


def out_of_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned listing scored by the model of the nine folds that exclude it."""
    return _oof(spark, tables_dir, N_FOLDS)


def cross_validated_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: rows, sold rows and held-out AUC of the ten-fold cross-validation."""
    return ev.fold_summary(_oof(spark, tables_dir, N_FOLDS))


def calibration_by_search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: mean out-of-fold probability against the observed share sold."""
    return ev.calibration(_oof(spark, tables_dir, N_FOLDS), cleaned(spark, tables_dir))


def cross_validated_roc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC figure content of three-fold out-of-fold model scores; written to the run folder."""
    out_dir = new_run_dir(spark, "cross_validated_roc_report", tables_dir)
    oof = _oof(spark, tables_dir, ROC_FOLDS)
    report = roc_report_tables(oof.select("fold", "label", "score"))
    return _materialize(report, out_dir + "/roc_report")


# ---------------------------------------------------------------- scoring


def score_requests_with_bundle(spark: SparkSession, requests: DataFrame, store: str, out_dir: str) -> DataFrame:
    """Score valid requests with the newest bundle of ``store``; quarantine the rest.

    Fails with a clear message when the store holds no bundle. Writes the
    quarantined requests (with reasons) and the scores under ``out_dir``.
    """
    model = M.load_bundle(spark, store)
    rejected_requests(requests).write.mode("errorifexists").parquet(out_dir + "/quarantined_requests")
    valid = valid_requests(requests).select("request_id", "ad_title", F.col("price_value").alias("price"))
    scores = M.score_listings(model, valid).select("request_id", "sold_probability")
    return _materialize(scores, out_dir + "/scores")


def score_ad_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score mode over every submitted ad: probability of a sale per valid request.

    Uses the newest bundle; raises BundleNotFound when none was trained.
    """
    out_dir = new_run_dir(spark, "score_ad_requests", tables_dir)
    requests = read_score_requests(spark, tables_dir)
    return score_requests_with_bundle(spark, requests, bundle_store(spark, tables_dir), out_dir)


# ---------------------------------------------------------------- time split


def _time_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    stored = pages(spark, tables_dir).where(F.col("fetched_at").isNotNull())
    boundary = utc_instant(HOLDOUT_START)
    return stored.where(F.col("fetched_at") < boundary), stored.where(F.col("fetched_at") >= boundary)


def _cleaned_side(side: DataFrame) -> DataFrame:
    return clean_ops_listings(parse.parse_listings(side, dedup_copies=False, on_mismatch="skip"))


def _holdout_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The model of the pages before the boundary and their cleaned listings, made once and kept."""
    store = _present_store(spark, tables_dir, "holdout_model")
    listings = store + "_listings"
    try:
        return M.load_bundle(spark, store), M.latest_table(spark, listings)
    except M.BundleNotFound:
        train_pages, _ = _time_sides(spark, tables_dir)
        path = M.save_table_version(_cleaned_side(train_pages), listings)
        clean = spark.read.schema(schemas.CLEAN_LISTINGS).parquet(path)
        model = M.fit_sale_model(clean, *TRAIN_BAND)
        M.save_bundle(model, store)
        return model, clean


def time_split_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on pages fetched before June 2026, measure AUC on listings fetched from June on."""
    model, train_clean = _holdout_model(spark, tables_dir)
    _, test_pages = _time_sides(spark, tables_dir)
    path = new_run_dir(spark, "time_split_holdout_auc", tables_dir) + "/recent_listings"
    test_clean = _materialize(_cleaned_side(test_pages), path, schemas.CLEAN_LISTINGS)
    return M.holdout_evaluation(model, train_clean, test_clean)


def score_recent_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score listings fetched from June 2026 on (no dedup) with the earlier pages' model."""
    model, _ = _holdout_model(spark, tables_dir)
    _, test_pages = _time_sides(spark, tables_dir)
    recent = parse.parse_listings(test_pages, on_mismatch="skip").withColumn("price", F.col("price").cast("long"))
    return M.score_listings(model, recent).select("page_id", "pos", "sold_probability")


# ---------------------------------------------------------------- learning curve


def boosting_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC on fold 0 of three as trees are added, 1 to 150.

    One model with the train mode's settings is fitted on folds 1 and 2 and
    read at every tree count on fold 0 (see :func:`gavel.operators.model.learning_curve`).
    """
    out_dir = new_run_dir(spark, "boosting_learning_curve", tables_dir)
    clean = _clean_once(spark, tables_dir, out_dir)
    folded = ev.stratified_folds(clean, k=ROC_FOLDS)
    vectorizer = M.TitleVectorizer(tfMin=TRAIN_BAND[0], tfMax=TRAIN_BAND[1]).fit(clean)
    data = vectorizer.transform(M.labelled(folded)).select("fold", "label", "features")
    gbt = M.fit_classifier(data.where(F.col("fold") != 0).select("features", "label"))
    return M.learning_curve(gbt, data.where(F.col("fold") == 0))


# ---------------------------------------------------------------- asking prices


def best_asking_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each submitted ad, the asking price with the highest expected income under the newest bundle.

    Raises BundleNotFound when none was trained.
    """
    model = M.load_bundle(spark, bundle_store(spark, tables_dir))
    valid = valid_requests(read_score_requests(spark, tables_dir)).where(F.col("price_value") >= 1)
    return M.best_asking_prices(model, valid.select("request_id", "ad_title", F.col("price_value").alias("price")))


# ---------------------------------------------------------------- drift over time


def weekly_listings(stored: DataFrame) -> DataFrame:
    """Cleaned listings of each week of fetch time: week_start (a Monday), period (weeks since 1970), first.

    Repeats are removed within the week. ``first`` marks listings that no earlier week has.
    """
    period = F.floor((F.unix_date(utc_day("fetched_at")) + 3) / 7).cast("int")
    raw = parse.parse_listings(stored.where(F.col("fetched_at").isNotNull()), dedup_copies=False, on_mismatch="skip")
    listing = ["ad_title", "n_bids", "price"]
    weeks = cast_listing_numbers(normalize_titles(raw)).groupBy(*listing).agg(F.collect_set(period).alias("periods"))
    rows = weeks.select(*listing, F.array_min("periods").alias("earliest"), F.explode("periods").alias("period"))
    return rows.select(
        "ad_title",
        "price",
        (F.col("n_bids") != 0).alias("sold_ind"),
        "period",
        (F.col("period") == F.col("earliest")).alias("first"),
    )


def weekly_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each week of fetch time, the AUC of a model trained on all pages of earlier weeks.

    All pages are parsed once. Weeks start on Monday, UTC; pages without a fetch time are left out.
    """
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "weekly_holdout_auc", tables_dir)
    listings = _materialize(weekly_listings(pages(spark, tables_dir)), run + "/weekly_listings")
    report = M.rolling_holdout(listings, parallelism=FIT_PARALLELISM)
    week_start = F.date_from_unix_date(F.col("period") * 7 - 3).alias("week_start")
    return report.select(week_start, "n_train", "n_test", "n_test_sold", "test_auc")
