"""Approximate summaries stay within their stated error bounds of the exact answers."""

import math
import re

import pytest
from pyspark.sql import functions as F

from gavel.operators import lexicon
from gavel.operators.clean import normalize_titles
from gavel.plans import preparation
from gavel.plans.common import cleaned, pages
from gavel.operators.parse import parse_listings


@pytest.fixture(scope="module")
def clean(spark, mid_dir):
    return cleaned(spark, mid_dir).cache()


def test_term_counts_bounds(spark, clean):
    exact = {r.term: r.term_count for r in lexicon.term_counts(clean).collect()}
    total = sum(exact.values())
    approx = {r.term: r.term_count for r in lexicon.approx_term_counts(clean).collect()}
    for term, count in exact.items():
        if count >= total / 1000:
            assert term in approx and abs(approx[term] - count) <= 0.01 * count
    for term, count in approx.items():
        assert abs(count - exact[term]) <= total / 2000


def test_word_sketches_merge_in_two_steps(spark, monkeypatch, capsys):
    monkeypatch.setattr(lexicon, "SKETCH_GROUPS", 3)
    titles = spark.range(0, 700, 1, 7).selectExpr("concat('lamp w', id % 50, ' w', id % 20) as ad_title")
    exact = {tuple(r) for r in lexicon.term_counts(titles).collect()}
    assert {tuple(r) for r in lexicon.approx_term_counts(titles, min_share=0.0).collect()} == exact
    capsys.readouterr()
    lexicon.approx_term_counts(titles, min_share=0.0).explain()
    # From tasks to their groups, and from the groups to the last task.
    assert [keys == "tasks" for keys in re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)] == [False, True]
    assert lexicon.approx_term_counts(titles.where("ad_title is null")).count() == 0


def test_lexicon_band_of_doubt(spark, clean):
    n = clean.count()
    exact = {r.term: r.term_count for r in lexicon.term_counts(clean).collect()}
    got = {r.term: r for r in lexicon.approx_lexicon(clean, 0.04, 0.8).collect()}
    for term, count in exact.items():
        if 0.045 * n <= count <= 0.75 * n:
            assert term in got
        if count < 0.035 * n or count > 0.85 * n:
            assert term not in got
    for term, row in got.items():
        assert abs(row.term_count - exact[term]) <= n / 200
    ordered = sorted(got.values(), key=lambda r: r.term_index)
    assert [r.term_index for r in ordered] == list(range(len(ordered)))
    assert ordered == sorted(ordered, key=lambda r: (-r.term_count, r.term))


def test_distinct_titles_within_two_percent(spark, mid_dir):
    parsed = parse_listings(pages(spark, mid_dir), on_mismatch="skip")
    titles = normalize_titles(parsed)
    exact = {r.search_term: r.n for r in titles.groupBy("search_term").agg(F.countDistinct("ad_title").alias("n")).collect()}
    got = {r.search_term: r.n_distinct_titles for r in preparation.approx_distinct_titles_by_term(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for term, n in exact.items():
        assert abs(got[term] - n) <= 0.02 * n


def test_price_quantiles_rank_bounds(spark, mid_dir, clean):
    got = {r.search_term: r for r in preparation.approx_price_quantiles_by_term(spark, mid_dir).collect()}
    prices = {}
    for r in clean.select("search_term", "price").collect():
        prices.setdefault(r.search_term, []).append(r.price)
    for term, values in prices.items():
        values.sort()
        n = len(values)
        row = got[term]
        assert row.n_listings == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= n / 100
