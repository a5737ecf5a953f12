"""Invariants of the sale model: probabilities, importances, bundles, held-out scores.

Fits here use few trees to keep the suite quick; the settings are parameters
of the operators, and the registered jobs keep the train mode's 150 trees.
"""

import os
import pickle
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.operators import boosting
from gavel.operators import evaluate as ev
from gavel.operators import model as M
from gavel.plans.common import cleaned
from gavel.session import shared_dir

FEW_TREES = {"maxIter": 8}


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return cleaned(spark, small_dir).cache()


@pytest.fixture(scope="module")
def fitted(clean):
    return M.fit_sale_model(clean, 0.04, 0.8, **FEW_TREES)


def test_probabilities_and_importances(spark, clean, fitted):
    scored = M.score_listings(fitted, clean)
    bounds = scored.agg(F.min("sold_probability"), F.max("sold_probability"), F.count(F.lit(1))).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 and bounds[2] == clean.count()
    imp = M.feature_importances(fitted).collect()
    assert len(imp) == len(M.bundle_lexicon(fitted)) + 1
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert min(r.importance for r in imp) >= 0.0
    assert imp[0].feature == "price"
    top = M.top_features(M.feature_importances(fitted)).orderBy("rank").collect()
    assert len(top) == 10 and all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_bundle_round_trip_and_missing_bundle(spark, clean, fitted):
    store = f"{shared_dir(spark)}/gavel-tests/{uuid.uuid4().hex}"
    with pytest.raises(M.BundleNotFound, match="run the training job first"):
        M.load_bundle(spark, store)
    M.save_bundle(fitted, store)
    newer = M.fit_sale_model(clean, 0.04, 0.8, maxIter=3)
    path = M.save_bundle(newer, store)
    assert M.latest_bundle_path(spark, store) == path
    loaded = M.load_bundle(spark, store)
    a = M.score_listings(newer, clean).select("page_id", "pos", "sold_probability")
    b = M.score_listings(loaded, clean).select("page_id", "pos", F.col("sold_probability").alias("again"))
    joined = a.join(b, ["page_id", "pos"])
    assert joined.count() == clean.count()
    assert joined.where(F.abs(F.col("sold_probability") - F.col("again")) > 1e-12).count() == 0
    assert M.bundle_lexicon(loaded) == M.bundle_lexicon(newer)
    assert os.path.basename(path) in path


def test_out_of_fold_scores_score_each_row_once(spark, clean, fitted):
    terms = M.bundle_lexicon(fitted)
    oof = M.out_of_fold_scores(clean, terms, k=3, parallelism=3, **FEW_TREES)
    folds = ev.stratified_folds(clean, k=3).select("page_id", "pos", F.col("fold").alias("expected"))
    joined = oof.join(folds, ["page_id", "pos"])
    assert oof.count() == clean.count() == joined.count()
    assert oof.select("page_id", "pos").distinct().count() == clean.count()
    assert joined.where(F.col("fold") != F.col("expected")).count() == 0
    aucs = [r.auc for r in ev.roc_auc(oof).collect()]
    assert all(0.5 < a <= 1.0 for a in aucs)


def test_a_fit_reads_listings_alike_once_and_gives_the_same_trees(spark, clean, monkeypatch):
    rows = M.TitleVectorizer(tfMin=0.04, tfMax=0.8).fit(clean).transform(M.labelled(clean)).select("features", "label")
    copies = rows.unionByName(rows).unionByName(rows)
    read = []
    monkeypatch.setattr(M, "spread", lambda df, fits=1: read.append(df.count()) or df.coalesce(1))
    grouped = M.fit_classifier(copies, maxIter=3)
    assert read == [rows.distinct().count()]
    single = M.classifier(maxIter=3).fit(copies.coalesce(1))
    assert grouped.trees[0].toDebugString.split("\n")[1:] == single.trees[0].toDebugString.split("\n")[1:]
    few = rows.limit(19)
    assert M.fit_classifier(few, maxIter=1).trees[0].numNodes == 1


def test_folds_grow_together_into_the_trees_of_single_fits(spark, clean, fitted):
    folded = ev.stratified_folds(clean, k=4)
    data = M.TitleVectorizerModel(lexicon=M.bundle_lexicon(fitted)).transform(M.labelled(folded)).select("fold", "label", "features").cache()

    def newest_job():
        spark.range(1).collect()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    begun = newest_job()
    M.fit_on_folds(data, 4, maxIter=1)
    between = newest_job()
    models = M.fit_on_folds(data, 4, maxIter=5)
    # Four more trees of five levels for each of the four folds: a job per level, not per level and fold.
    assert (newest_job() - between) - (between - begun) < 2 * 4 * 5
    single = M.classifier(maxIter=1).fit(data.where("fold != 2").coalesce(1))
    assert models[2].trees[0].toDebugString.split("\n")[1:] == single.trees[0].toDebugString.split("\n")[1:]
    assert [len(m.trees) for m in models] == [5] * 4 and models[0].treeWeights == [1.0] + [0.1] * 4


def test_a_model_splits_only_on_the_words_it_knows(spark, clean, fitted):
    words = M.bundle_lexicon(fitted)
    features = lambda terms: M.TitleVectorizerModel(lexicon=terms).transform(M.labelled(clean)).select("features", "label")
    rows = features(words).select(M.vector_to_array("features").alias("features"), "label", F.array(F.lit(1), F.lit(1)).alias("weights"))
    known = list(range(1, len(words), 3))
    every, some = M.fit_boosted_trees(rows, M.classifier(maxIter=1), 2, [list(range(len(words))), known])
    alone = M.classifier(maxIter=1).fit(features([words[i] for i in known]).coalesce(1))
    assert (every.numFeatures, some.numFeatures) == (len(words) + 1, len(known) + 1)
    assert some.trees[0].toDebugString.split("\n")[1:] == alone.trees[0].toDebugString.split("\n")[1:]


def test_equal_title_and_price_score_alike(spark, fitted):
    rows = spark.createDataFrame(
        [(1, "Vintage lamp", 40), (2, "Vintage lamp", 40), (3, "vintage lamp", 40)],
        "request_id long, ad_title string, price long",
    )
    got = {r.request_id: r.sold_probability for r in M.score_listings(fitted, rows).collect()}
    assert got[1] == got[2]
    norm = {r.request_id: r.sold_probability for r in M.score_listings(fitted, rows, normalize=True).collect()}
    assert norm[1] == norm[3]


def test_learning_curve_ends_at_the_full_model(spark, clean, fitted):
    terms = M.bundle_lexicon(fitted)
    folded = ev.stratified_folds(clean, k=3)
    data = M.TitleVectorizerModel(lexicon=terms).transform(M.labelled(folded)).select("fold", "label", "features")
    gbt = M.classifier(maxIter=6).fit(data.where(F.col("fold") != 0))
    curve = {r.n_trees: r.auc for r in M.learning_curve(gbt, data.where(F.col("fold") == 0)).collect()}
    assert sorted(curve) == list(range(1, 7))
    held = gbt.transform(data.where(F.col("fold") == 0))
    full = M.sold_probability(held, "score").select(F.lit(0).alias("fold"), F.col("label").cast("int").alias("label"), "score")
    assert curve[6] == pytest.approx(ev.roc_auc(full).collect()[0].auc)


def test_folds_accept_another_classifier(spark, clean, fitted):
    from pyspark.ml.classification import LogisticRegression

    oof = M.out_of_fold_scores(clean, M.bundle_lexicon(fitted), k=3, parallelism=3, estimator=LogisticRegression(maxIter=20))
    assert oof.count() == clean.count()
    assert oof.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_fold_summary_and_calibration_counts(spark, clean, fitted):
    oof = M.out_of_fold_scores(clean, M.bundle_lexicon(fitted), k=3, parallelism=3, **FEW_TREES)
    summary = {r.fold: r for r in ev.fold_summary(oof).collect()}
    folds = ev.stratified_folds(clean, k=3).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("sold_ind").alias("s")
    )
    for r in folds.collect():
        assert (summary[r.fold].n_rows, summary[r.fold].n_sold) == (r.n, r.s)
        assert 0.0 <= summary[r.fold].auc <= 1.0
    calib = {r.search_term: r for r in ev.calibration(oof, clean).collect()}
    exact = clean.groupBy("search_term").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("sold_ind").cast("double")).alias("rate"))
    for r in exact.collect():
        assert calib[r.search_term].n_listings == r.n
        assert calib[r.search_term].observed_rate == pytest.approx(r.rate)
        assert 0.0 <= calib[r.search_term].mean_score <= 1.0


def test_holdout_evaluation_counts_each_side(spark, small_dir):
    from gavel.operators.clean import clean_listings
    from gavel.operators.parse import parse_listings
    from gavel.sources.tables import read_result_pages

    stored = read_result_pages(spark, small_dir).where(F.col("fetched_at").isNotNull())
    boundary = F.to_timestamp(F.lit("2026-06-01 00:00:00"))
    train = clean_listings(parse_listings(stored.where(F.col("fetched_at") < boundary), dedup_copies=False, on_mismatch="skip"))
    test = clean_listings(parse_listings(stored.where(F.col("fetched_at") >= boundary), dedup_copies=False, on_mismatch="skip"))
    model = M.fit_sale_model(train, 0.04, 0.8, **FEW_TREES)
    row = M.holdout_evaluation(model, train, test).collect()[0]
    assert (row.n_train, row.n_test, row.n_test_sold) == (train.count(), test.count(), test.where("sold_ind").count())
    assert 0.0 <= row.test_auc <= 1.0


def test_views_of_many_models_stay_small():
    n, bins = 5000, 128
    rng = np.random.default_rng(5)
    flags = np.packbits(rng.random((n, 24)) < 0.3, axis=1).T
    side = boosting._Side(rng.integers(0, bins, n), flags, np.where(rng.random(n) < 0.5, 1, -1).astype(np.int8), np.full(n, 3), bins)
    # The root splits by flag 9, its left child by price, its right child not at all.
    levels = [(np.array([10]), np.array([bins])), (np.array([0, -1]), np.array([40, bins]))]
    held = flags[1] & 64 > 0
    assert side.nodes(levels).tolist() == np.where(held, 2, side.codes > 40).tolist()
    side.add_tree(levels, np.array([0.1, 0.2, 0.3, 0.4]))
    assert len(pickle.dumps(side, protocol=5)) < 16 * n
