"""Folds, ROC curves, areas and resampling against hand-worked and brute-force answers."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.operators import evaluate as ev
from gavel.operators.ordering import rank_within, running_totals


def test_folds_are_contiguous_blocks_per_class(spark):
    rows = [(i, 0, True) for i in range(8)] + [(100 + i, 0, False) for i in range(4)]
    df = spark.createDataFrame(rows, "page_id long, pos int, sold_ind boolean").repartition(5)
    out = ev.stratified_folds(df, k=3).orderBy("page_id").collect()
    assert [r.fold for r in out if r.sold_ind] == [0, 0, 0, 1, 1, 1, 2, 2]
    assert [r.fold for r in out if not r.sold_ind] == [0, 0, 1, 2]


def test_folds_refuse_a_small_class(spark):
    df = spark.createDataFrame([(i, 0, i < 8) for i in range(10)], "page_id long, pos int, sold_ind boolean")
    with pytest.raises(ev.TooFewRows):
        ev.stratified_folds(df, k=3)


def fixed_scores(spark):
    rows = [
        (0, 0.9, 1), (0, 0.8, 1), (0, 0.8, 0), (0, 0.2, 0),
        (1, 0.7, 0), (1, 0.6, 1), (1, 0.4, 1), (1, 0.1, 0),
    ]
    return spark.createDataFrame(rows, "fold int, score double, label int")


def test_roc_curve_collapses_ties(spark):
    curve = ev.roc_curve(fixed_scores(spark)).orderBy("fold", "point_index").collect()
    f0 = [(r.fpr, r.tpr) for r in curve if r.fold == 0]
    f1 = [(r.fpr, r.tpr) for r in curve if r.fold == 1]
    assert f0 == [(0, 0), (0, 0.5), (0.5, 1), (1, 1)]
    assert f1 == [(0, 0), (0.5, 0), (0.5, 0.5), (0.5, 1), (1, 1)]
    assert curve[0].threshold is None


def test_areas_resampling_and_mean(spark):
    scores = fixed_scores(spark)
    aucs = {r.fold: r.auc for r in ev.roc_auc(scores).collect()}
    assert aucs == {0: pytest.approx(0.875), 1: pytest.approx(0.5)}
    assert ev.cv_auc(ev.roc_auc(scores)).collect()[0].cv_auc == pytest.approx(0.6875)
    grid = ev.interpolate_roc(ev.roc_curve(scores), n_grid=5).orderBy("fold", "grid_index").collect()
    assert [r.tpr for r in grid if r.fold == 0] == pytest.approx([0.5, 0.75, 1, 1, 1])
    assert [r.tpr for r in grid if r.fold == 1] == pytest.approx([0, 0, 1, 1, 1])
    mean = ev.mean_roc(ev.interpolate_roc(ev.roc_curve(scores), n_grid=5), n_grid=5)
    assert [r.mean_tpr for r in mean.orderBy("grid_index").collect()] == pytest.approx([0, 0.375, 1, 1, 1])
    assert ev.mean_roc_auc(mean).collect()[0].mean_auc == pytest.approx(0.71875)


def test_one_class_fold_has_no_area(spark):
    df = spark.createDataFrame([(0, 0.3, 1), (0, 0.5, 1)], "fold int, score double, label int")
    assert ev.roc_auc(df).collect()[0].auc is None
    assert ev.approx_roc_auc(df).collect()[0].auc is None


def pair_share(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


scored_rows = st.lists(
    st.tuples(st.integers(min_value=0, max_value=6).map(lambda v: v / 4.0), st.integers(min_value=0, max_value=1)),
    min_size=2,
    max_size=40,
).filter(lambda rows: {y for _, y in rows} == {0, 1})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=scored_rows)
def test_area_is_the_share_of_ordered_pairs(spark, rows):
    df = spark.createDataFrame([(0, s, y) for s, y in rows], "fold int, score double, label int").repartition(3)
    assert ev.roc_auc(df).collect()[0].auc == pytest.approx(pair_share(rows))
    assert ev.approx_roc_auc(df).collect()[0].auc == pytest.approx(pair_share(rows), rel=0.01)


def test_one_extreme_score_leaves_the_approximate_area_right(spark):
    rnd = random.Random(5)
    scores = [rnd.randint(0, 1500) / 1500 for _ in range(3000)]
    rows = [(0, s, int(rnd.random() < s)) for s in scores] + [(0, -1e12, 0)]
    df = spark.createDataFrame(rows, "fold int, score double, label int")
    exact = ev.roc_auc(df).collect()[0].auc
    assert ev.approx_roc_auc(df).collect()[0].auc == pytest.approx(exact, rel=1e-3)


def read_curve(points, x):
    """The resampling rule written out directly over a list of (fpr, tpr) points."""
    at = [t for f, t in points if f == x]
    if at:
        return max(at)
    x0 = max(f for f, _ in points if f < x)
    x1 = min(f for f, _ in points if f > x)
    y0 = max(t for f, t in points if f == x0)
    y1 = min(t for f, t in points if f == x1)
    return y0 + (y1 - y0) / (x1 - x0) * (x - x0)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=scored_rows)
def test_resampling_follows_the_curve(spark, rows):
    df = spark.createDataFrame([(0, s, y) for s, y in rows], "fold int, score double, label int")
    curve = ev.roc_curve(df)
    points = [(r.fpr, r.tpr) for r in curve.collect()]
    grid = ev.interpolate_roc(curve, n_grid=11).orderBy("grid_index").collect()
    for r in grid:
        assert r.tpr == pytest.approx(read_curve(points, r.fpr))


def test_ranking_and_running_totals_match_windows(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 3), i, rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, v int").repartition(7)
    ranked = rank_within(df, ["g"], ["k"], rank_col="r", size_col="n")
    expected = df.select(
        "g", "k",
        (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
    )
    assert sorted(ranked.select("g", "k", "r", "n").collect()) == sorted(expected.collect())
    totals = running_totals(df, ["g"], [F.desc("k")], {"v": F.col("v")}, rank_col="r")
    w = Window.partitionBy("g").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "k", F.sum("v").over(w).alias("cum_v"), F.sum("v").over(Window.partitionBy("g")).alias("total_v"))
    assert sorted(totals.select("g", "k", "cum_v", "total_v").collect()) == sorted(want.collect())
