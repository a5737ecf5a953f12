"""Parsing, cleaning and title-word rules on small hand-built pages.

All markup, titles and prices below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.text import extract_bids, whole_bids
from gavel.operators import clean, features, lexicon, parse

WHEN = dt.datetime(2026, 3, 1, 12, 0, 0)


def listing_block(title, price, bids):
    # Made-up auction markup with the decoys real pages carry: the title again
    # in a double-quoted attribute and in link text, and a double-quoted badge.
    bids_text = "" if bids is None else f"<span class=\"bc\">{bids}</span>"
    return (
        f"<li><a href=\"/lot/1\"><img src=\"/p.jpg\" alt='{title}'></a>"
        f"<h3><a title=\"View: {title}\">{title}</a></h3><img alt=\"Top seller\">"
        f"<span class=\"cur\">AU <b>$</b>{price}</span>{bids_text}</li>"
    )


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(pid, term, num, WHEN, html) for pid, term, num, html in rows], schemas.RESULT_PAGES
    )


def test_parse_one_listing(spark):
    html = listing_block("Zephyr 88 - Tandem No 4", "615.00", "30 bids")
    out = parse.parse_listings(pages_df(spark, [(1, "road+bicycle", 1, html)]), on_mismatch="skip").collect()
    assert [(r.ad_title, r.n_bids, r.price, r.pos) for r in out] == [("Zephyr 88 - Tandem No 4", "30", "615", 0)]


def test_missing_bids_fail_the_strict_parse_and_are_quarantined(spark):
    html = listing_block("Zephyr 88 - Tandem No 4", "615.00", None)
    pages = pages_df(spark, [(77, "road+bicycle", 1, html)])
    with pytest.raises(PySparkException, match="page_id=77"):
        parse.parse_listings(pages, on_mismatch="error").collect()
    assert parse.parse_listings(pages, on_mismatch="skip").count() == 0
    q = parse.quarantined_pages(pages).collect()
    assert [(r.page_id, r.n_titles, r.n_bids, r.n_prices, r.reason) for r in q] == [(77, 1, 0, 1, "misaligned")]


def test_null_markup_is_quarantined_and_empty_page_is_aligned(spark):
    pages = pages_df(spark, [(1, "t", 1, None), (2, "t", 1, "<html>no results</html>")])
    checks = {r.page_id: r for r in parse.check_alignment(pages).collect()}
    assert (checks[1].n_titles, checks[1].aligned) == (None, False)
    assert (checks[2].n_titles, checks[2].aligned) == (0, True)
    assert parse.parse_listings(pages, on_mismatch="skip").count() == 0


def test_bid_counts_of_any_length_and_place(spark):
    # Made-up page ends: a long number, a line break before the mark, a count without a mark at the end.
    long = "1234567890" * 5
    html = f"{long} bids 1,024 bids 7\n bids 5 bid6 bid bid x{long},{long} bidders 12"
    pages = pages_df(spark, [(1, "t", 1, html), (2, "t", 1, "3"), (3, "t", 1, None)])
    found = {r.page_id: r.b for r in pages.select("page_id", extract_bids("html").alias("b")).collect()}
    assert found == {1: [long, "024", "5", "6", long], 2: [], 3: None}
    whole = pages_df(spark, [(1, "t", 1, "1,024 bids 1,,234 bids 9,111,222,333,444,555,666 bids ,8 bids 9")])
    assert whole.select(whole_bids("html")).first()[0] == [1024, 234, 9111222333444555666, 8]


def test_bid_counts_and_lots_take_one_search_of_the_page(spark):
    html = "alt='a' /lot/x /lot/12 /lot/3 1 bid $</b>1 alt='b' al /lots/4 2 bids $</b>2 alt='/lot/5' /lot/007 3 bids $</b>3"
    listings = parse.whole_listings(pages_df(spark, [(1, "t", 1, html)]))
    assert [r.lot_id for r in listings.orderBy("pos").collect()] == [12, None, 7]
    # Cutting the page into pieces copies its markup, once more for every listing.
    for parsed in (listings, parse.parse_listings(pages_df(spark, [(1, "t", 1, html)]), on_mismatch="skip")):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert "split(" not in plan and "[^a]*+" not in plan


def test_price_and_bid_patterns(spark):
    html = (
        "<b>$</b>1,250.00 <b>$</b>0.99 <b>$</b>x "
        "0 bids 1 bid 1,024 bids 2 bidons 3 Bids "
        "alt='Men's bike' alt=\"logo\" alt=''"
    )
    pages = pages_df(spark, [(5, "t", 1, html)])
    assert [r.price for r in parse.extracted_prices(pages).orderBy("pos").collect()] == ["1", "0"]
    assert [r.n_bids for r in parse.extracted_bids(pages).orderBy("pos").collect()] == ["0", "1", "024", "2"]
    assert [r.ad_title for r in parse.extracted_titles(pages).orderBy("pos").collect()] == ["Men", ""]


def test_fetch_copies_count_once(spark):
    html = listing_block("Red Bike", "10.00", "2 bids")
    pages = pages_df(spark, [(9, "t", 1, html), (9, "t", 1, html)])
    assert parse.parse_listings(pages, on_mismatch="skip").count() == 1
    assert parse.check_alignment(pages).count() == 1


def raw(spark, rows):
    return spark.createDataFrame(
        [(i, i, "t", title, bids, price) for i, (title, bids, price) in enumerate(rows)],
        "page_id long, pos int, search_term string, ad_title string, n_bids string, price string",
    )


def test_clean_one_listing(spark):
    out = clean.clean_listings(raw(spark, [("Zephyr 88 - Tandem No 4", "30", "615")])).collect()
    assert [(r.ad_title, r.price, r.sold_ind) for r in out] == [("zephyr   tandem no ", 615, True)]


def test_normalisation_deletes_rather_than_replaces(spark):
    df = raw(spark, [("Café Hi-Spec", "0", "1"), ("A &amp; B", "0", "1"), ("123", "0", "1"), ("35mm", "0", "1")])
    got = [r.ad_title for r in clean.normalize_titles(df).orderBy("page_id").collect()]
    assert got == ["caf hispec", "a amp b", "", "mm"]


def test_dedup_uses_the_bid_count_and_keeps_the_smallest_key(spark):
    df = raw(spark, [("Bike 1", "2", "10"), ("BIKE 2", "2", "10"), ("Bike 3", "5", "10"), ("Bike 4", "0", "10")])
    out = clean.clean_listings(df).orderBy("page_id").collect()
    assert [(r.page_id, r.ad_title, r.price, r.sold_ind) for r in out] == [
        (0, "bike ", 10, True),
        (2, "bike ", 10, True),
        (3, "bike ", 10, False),
    ]


def test_leading_zeros_and_overflow(spark):
    ok = clean.cast_listing_numbers(raw(spark, [("a", "024", "000")])).collect()[0]
    assert (ok.n_bids, ok.price) == (24, 0)
    with pytest.raises(PySparkException, match="does not fit"):
        clean.cast_listing_numbers(raw(spark, [("a", "1", "99999999999999999999")])).collect()


def cleaned_titles(spark, titles, sold=None):
    sold = sold or [True] * len(titles)
    return spark.createDataFrame(
        [(i, 0, "t", t, 10 + i, s) for i, (t, s) in enumerate(zip(titles, sold))], schemas.CLEAN_LISTINGS
    )


def test_vectorise_with_the_full_band(spark):
    clean_df = cleaned_titles(spark, ["zephyr   tandem no "])
    lex = lexicon.select_lexicon(clean_df, 0.0, 1.0)
    terms = lexicon.collect_lexicon(lex)
    assert terms == ["no", "tandem", "zephyr"]
    row = features.vectorize_titles(clean_df, terms).collect()[0]
    assert row.indicators == [True, True, True] and "ad_title" not in row.asDict()
    arrays = features.assemble_features(clean_df, terms).collect()[0]
    assert arrays.features == [10.0, 1.0, 1.0, 1.0] and arrays.label == 1.0


def test_band_counts_occurrences_and_matching_is_by_substring(spark):
    clean_df = cleaned_titles(spark, ["red red red bike", "red bikes", "blue bike", "helmet"])
    lex = lexicon.select_lexicon(clean_df, 0.5, 0.75)
    assert lexicon.collect_lexicon(lex) == ["bike"]
    present = features.term_indicators(clean_df, ["bike"]).orderBy("page_id").collect()
    assert [r.present for r in present] == [True, True, True, False]


def test_a_word_spelled_price_does_not_clash(spark):
    clean_df = cleaned_titles(spark, ["best price"])
    names = features.feature_names(lexicon.select_lexicon(clean_df, 0.0, 1.0)).orderBy("feature_index").collect()
    assert [r.feature for r in names] == ["price", "has_best", "has_price"]


def test_scoring_matches_the_raw_title_unless_asked_to_normalise(spark):
    # A made-up request.
    req = spark.createDataFrame(
        [(1, "t", "Steel womens", " 40 ", WHEN)], schemas.SCORE_REQUESTS
    )
    raw_f = features.scoring_features(req, ["mens", "steel"]).collect()[0].features
    norm_f = features.scoring_features(req, ["mens", "steel"], normalize=True).collect()[0].features
    assert raw_f == [40.0, 1.0, 0.0] and norm_f == [40.0, 1.0, 1.0]


def test_request_validation_reasons(spark):
    # Made-up requests covering every way a typed price can be wrong.
    prices = [" 99 ", "-5", "+7", "", "1,234", "45.50", "12e3", "$40", "٤٢", "99999999999999999999", None]
    rows = [(i, "t", "Lamp", p, WHEN) for i, p in enumerate(prices)]
    rows += [(100, "t", None, "5", WHEN), (101, "t", "", "5", WHEN)]
    req = spark.createDataFrame(rows, schemas.SCORE_REQUESTS)
    reasons = {r.request_id: r.reason for r in features.rejected_requests(req).collect()}
    assert reasons == {
        3: "bad_price", 4: "bad_price", 5: "bad_price", 6: "bad_price", 7: "bad_price", 8: "bad_price",
        9: "bad_price", 10: "missing_price", 100: "missing_title", 101: "missing_title",
    }
    valid = {r.request_id: r.price_value for r in features.valid_requests(req).collect()}
    assert valid == {0: 99, 1: -5, 2: 7}


def test_lexicon_size_guard(spark):
    clean_df = cleaned_titles(spark, ["a b c d e f"])
    with pytest.raises(lexicon.LexiconTooLarge):
        lexicon.collect_lexicon(lexicon.select_lexicon(clean_df, 0.0, 1.0), max_terms=3)


def test_per_term_dedup_stays_within_the_term(spark):
    df = raw(spark, [("Lamp", "1", "5"), ("Lamp", "1", "5")]).withColumn(
        "search_term", F.when(F.col("page_id") == 0, "a").otherwise("b")
    )
    assert clean.clean_listings(df).count() == 1
    assert clean.clean_listings(df, within=["search_term"]).count() == 2


def test_price_bands_are_ordered_and_cover_every_listing(spark, small_dir):
    from gavel.operators.reports import price_band_sale_rates
    from gavel.plans.common import cleaned

    clean_df = cleaned(spark, small_dir)
    bands = price_band_sale_rates(clean_df).collect()
    per_term = {}
    for r in bands:
        per_term.setdefault(r.search_term, []).append(r)
        assert 0 <= r.band <= 9 and r.sold_rate == r.n_sold / r.n_listings
    sizes = {r.search_term: r.n for r in clean_df.groupBy("search_term").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {t: sum(r.n_listings for r in rows) for t, rows in per_term.items()} == sizes
    for rows in per_term.values():
        rows.sort(key=lambda r: r.band)
        assert all(a.max_price < b.min_price for a, b in zip(rows, rows[1:]))


def test_requests_scan_and_union(spark, small_dir, tmp_path):
    from gavel.operators import reports
    from gavel.sources.tables import read_result_pages, read_watch_terms, scan_pages

    watch = read_watch_terms(spark, small_dir)
    fixed = reports.build_search_requests(watch, "https://example.test/s?q=", "&p=", n_pages=2)
    assert fixed.count() == 2 * watch.count()
    assert fixed.where(~F.col("url").startswith("https://example.test/s?q=")).count() == 0
    with pytest.raises(ValueError):
        reports.build_search_requests(watch, n_pages=0)
    # A JSON copy of the stored pages scans back to the same rows.
    stored = read_result_pages(spark, small_dir)
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    stored.write.option("timestampFormat", micros).json(str(tmp_path / "pages_json"))
    again = scan_pages(spark, str(tmp_path / "pages_json"), format="json", timestampFormat=micros)
    assert sorted(again.collect()) == sorted(stored.collect())
    wanted = scan_pages(spark, str(tmp_path / "pages_json"), "json", reports.build_search_requests(watch))
    assert wanted.select("page_id").distinct().count() == reports.select_stored_pages(stored, reports.build_search_requests(watch)).count()
    listings = parse.parse_listings(stored, on_mismatch="skip")
    assert parse.union_listings(listings, listings).count() == 2 * listings.count()
