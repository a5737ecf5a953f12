"""Whole jobs from stored pages to their results, with few trees to keep the suite quick."""

import datetime as dt

import pytest
from compare import duck_rows
from pyspark.sql import functions as F

from gavel.functions.bloom import bloom_filter, may_hold
from gavel.operators import model as M
from gavel.operators.evaluate import TooFewRows, require_rows
from gavel.plans import preparation, reporting, training
from gavel.plans.common import CLEAN_SQL, PAGES_SQL, with_ctes
from gavel.session import shared_dir


@pytest.fixture(scope="module")
def few_trees():
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(M.SALE_MODEL_SETTINGS, "maxIter", 3)
        yield


@pytest.fixture(scope="module")
def trained(spark, small_dir, few_trees):
    return training.train_sale_model(spark, small_dir).first()


def newest_run(spark, job, name):
    """What the last run of a job wrote under ``name``."""
    return spark.read.parquet(f"{shared_dir(spark)}/gavel/runs/*/{job}-*/{name}")


def test_training_counts_saves_and_evaluates(spark, small_dir, trained):
    _, [(n, sold)] = duck_rows(small_dir, with_ctes(PAGES_SQL, CLEAN_SQL) + "SELECT count(*), count(*) FILTER (WHERE sold_ind) FROM clean")
    bundle = M.load_bundle(spark, training.bundle_store(spark, small_dir))
    words = [r["term"] for r in preparation.select_lexicon(spark, small_dir).orderBy("term_index").collect()]
    assert (trained["n_listings"], trained["n_sold"], trained["n_terms"]) == (n, sold, len(words))
    assert M.bundle_lexicon(bundle) == words and bundle.stages[1].getNumTrees == 3
    assert 0.5 < trained["cv_auc"] <= 1
    # Without refitting: the stored out-of-fold scores give the same mean.
    aucs = training.cross_validated_auc(spark, small_dir)
    assert aucs.count() == 10 and aucs.agg(F.avg("auc")).first()[0] == pytest.approx(trained["cv_auc"])
    quarantine = newest_run(spark, "train_sale_model", "quarantined_pages").select("page_id").distinct()
    unaligned = preparation.check_alignment(spark, small_dir).where("not aligned").select("page_id")
    assert sorted(quarantine.collect()) == sorted(unaligned.collect()) != []
    assert newest_run(spark, "train_sale_model", "top_features").where("rank = 1").count() >= 1


def test_best_asking_prices_keep_their_laws(spark, small_dir, trained):
    got = training.best_asking_price(spark, small_dir).cache()
    scores = training.score_ad_requests(spark, small_dir)
    both = got.join(scores, "request_id")
    assert got.count() == both.count() == got.select("request_id").distinct().count() > 0
    assert both.where("asked_probability != sold_probability").count() == 0
    assert got.where("best_price * best_probability < asked_price * asked_probability").count() == 0
    assert got.where("best_price < 1 or asked_price < 1 or best_probability not between 0 and 1").count() == 0
    assert got.where("best_price < floor(asked_price / 2) or best_price > asked_price * 1.5").count() == 0


def test_best_asking_prices_by_hand(spark, small_dir, trained):
    model = M.load_bundle(spark, training.bundle_store(spark, small_dir))
    largest = (1 << 63) - 1
    # Made up for the test: ads with the smallest and the largest prices, and one sent twice.
    ads = [(1, "Road Bicycle", 1), (2, "Road Bicycle", 1), (3, "film camera", 77), (4, "film camera", largest)]
    table = spark.createDataFrame(ads, "request_id long, ad_title string, price long")
    got = {r["request_id"]: r for r in M.best_asking_prices(model, table).collect()}
    for request_id, title, price in ads:
        offers = [p for p in {price * t // 10 for t in range(5, 16)} if 1 <= p <= largest]
        rows = spark.createDataFrame([(title, p) for p in offers], "ad_title string, price long")
        chance = {r["price"]: r["sold_probability"] for r in M.score_listings(model, rows).collect()}
        best = max(offers, key=lambda p: (float(p) * chance[p], -p))
        assert tuple(got[request_id]) == (request_id, price, chance[price], best, chance[best])
    assert tuple(got[1])[1:] == tuple(got[2])[1:]


def test_training_on_asking_prices(spark, small_dir, trained):
    bundle = M.latest_bundle_path(spark, training.bundle_store(spark, small_dir))
    got = training.train_asking_price_model(spark, small_dir).first()
    known = "lots AS (" + reporting.LATEST_AUCTIONS_SQL + ") SELECT count(*) FILTER (WHERE asking_price IS NULL), "
    known += "count(asking_price), count(*) FILTER (WHERE sold_ind AND asking_price IS NOT NULL)"
    _, [counts] = duck_rows(small_dir, f"WITH {known} FROM lots LEFT JOIN auction_lots USING (lot_id)")
    assert tuple(got)[:3] == counts and 0 <= got["cv_auc"] <= 1 and got["n_terms"] > 0
    assert M.latest_bundle_path(spark, training.bundle_store(spark, small_dir)) == bundle
    few = spark.createDataFrame([(True,)] * 20 + [(False,)] * 9, "sold_ind boolean")
    with pytest.raises(TooFewRows, match="fewer than k=10"):
        require_rows(few, 10)


def test_weekly_auc_splits_by_week(spark, small_dir, few_trees):
    got = {r["week_start"]: r for r in training.weekly_holdout_auc(spark, small_dir).collect()}
    listings = f"""(SELECT DISTINCT CAST(date_trunc('week', fetched_at) AS DATE) AS week, regexp_replace(lower(ad_title),
        '[^a-z ]', '', 'g') AS title, CAST(n_bids AS BIGINT) AS bids, CAST(price AS BIGINT) AS price FROM listings
        WHERE fetched_at IS NOT NULL)"""
    _, rows = duck_rows(small_dir, with_ctes(PAGES_SQL) + f"SELECT * FROM {listings}")
    assert set(got) == {r[0] for r in rows} and len(got) > 1
    for week, r in got.items():
        test, train = {x[1:] for x in rows if x[0] == week}, {x[1:] for x in rows if x[0] < week}
        sold = lambda side: sum(x[1] != 0 for x in side)
        assert week.weekday() == 0 and isinstance(week, dt.date)
        assert (r["n_train"], r["n_test"], r["n_test_sold"]) == (len(train), len(test), sold(test))
        both = all(0 < sold(side) < len(side) for side in (test, train))
        assert (r["test_auc"] is not None) == both and (not both or 0 <= r["test_auc"] <= 1)


def test_wide_features_equal_the_indicators(spark, small_dir):
    wide = preparation.wide_feature_table(spark, small_dir)
    narrow = {tuple(r[:2]): r for r in preparation.vectorize_titles(spark, small_dir).collect()}
    names = [r["feature"] for r in preparation.feature_names(spark, small_dir).orderBy("feature_index").collect()]
    assert wide.columns == ["page_id", "pos", "price", "sold_ind", *names[1:]]
    rows = wide.collect()
    assert len(rows) == len(narrow)
    assert all(tuple(r[2:4]) == tuple(narrow[r[:2]][2:4]) and list(r[4:]) == narrow[r[:2]]["indicators"] for r in rows)


def test_only_pages_that_may_have_copies_are_shuffled(spark, small_dir, capsys):
    reporting.select_stored_pages(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    below_union = plan[: plan.index("(1) ")].split(":-", 1)[1]
    straight, deduplicated = below_union.split("\n   +- ", 1)
    # Pages without copies only meet the broadcast requests; the others go through an exchange.
    assert "SortMergeJoin" not in straight and "BroadcastHashJoin" in straight and "Exchange" in deduplicated


def test_bloom_filter_passes_all_its_values_and_few_others(spark):
    words = bloom_filter(spark.range(0, 30_000, 3), "id")
    passed = spark.range(30_000).where(may_hold(words, F.col("id")))
    assert passed.where("id % 3 = 0").count() == 10_000 and passed.where("id % 3 > 0").count() < 400
    assert spark.range(9).where(may_hold(bloom_filter(spark.range(0), "id"), F.col("id"))).count() == 0


def test_recovered_listings_are_not_ingested_ones(spark, small_dir):
    found = preparation.recover_misaligned_pages(spark, small_dir)
    assert found.count() > 0
    assert found.join(preparation.ingest_result_pages(spark, small_dir), "page_id").count() == 0
    assert newest_run(spark, "recover_misaligned_pages", "quarantined_sections").where("n_bids = 1 and n_prices = 1").count() == 0
