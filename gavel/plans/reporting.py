"""Reports per search term and per title word, and the watch-list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import auctions
from gavel.operators import clean as clean_ops
from gavel.operators import features as feature_ops
from gavel.operators import parse
from gavel.operators import reports
from gavel.operators.lexicon import lexicon_per_group, lexicon_words, select_lexicon
from gavel.plans.common import (
    CLEAN_SQL,
    PAGES_SQL,
    PER_TERM_SQL,
    TERMS_SQL,
    TRAIN_BAND,
    cleaned,
    cleaned_once,
    cleaned_within_terms,
    lexicon,
    lexicon_sql,
    pages,
    with_ctes,
)
from gavel.plans.preparation import SECTIONS_SQL
from gavel.session import ensure_checkpoint_dir, new_run_dir
from gavel.sources.tables import read_score_requests, read_watch_terms


def page_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: stored rows, pages, unreadable, misaligned and empty pages, listings."""
    return reports.page_quality_report(pages(spark, tables_dir))


PAGE_QUALITY_SQL = with_ctes(PAGES_SQL) + """
SELECT f.search_term,
       (SELECT count(*) FROM result_pages r WHERE r.search_term = f.search_term) AS n_rows,
       count(*) AS n_pages,
       count(*) FILTER (WHERE html IS NULL) AS n_null_html,
       count(*) FILTER (WHERE html IS NOT NULL
                        AND NOT (len(titles) = len(bids) AND len(bids) = len(prices))) AS n_misaligned,
       count(*) FILTER (WHERE html IS NOT NULL AND len(titles) = len(bids) AND len(bids) = len(prices)
                        AND len(titles) = 0) AS n_empty,
       CAST(coalesce(sum(len(titles)) FILTER (WHERE html IS NOT NULL AND len(titles) = len(bids)
                                     AND len(bids) = len(prices)), 0) AS BIGINT) AS n_listings
FROM fields f GROUP BY f.search_term
"""


def duplicate_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: parsed listings, listings kept after the global dedup, and removed ones."""
    ensure_checkpoint_dir(spark)
    parsed = parse.parse_listings(pages(spark, tables_dir), dedup_copies=False, on_mismatch="skip")
    parsed = parsed.drop("page_number", "fetched_at").checkpoint(eager=True)
    return reports.duplicate_listing_report(parsed, clean_ops.clean_listings(parsed))


DUPLICATE_REPORT_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """
SELECT search_term, n_raw, coalesce(n_kept, 0) AS n_kept, n_raw - coalesce(n_kept, 0) AS n_removed
FROM (SELECT search_term, count(*) AS n_raw FROM listings GROUP BY search_term)
LEFT JOIN (SELECT search_term, count(*) AS n_kept FROM clean GROUP BY search_term) USING (search_term)
"""


def truncated_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: prices the parse cut at a thousands separator, and their share."""
    return reports.truncated_price_audit(pages(spark, tables_dir))


TRUNCATED_PRICE_SQL = with_ctes(PAGES_SQL) + """
SELECT search_term, CAST(sum(len(titles)) AS BIGINT) AS n_listings,
       CAST(sum(len(regexp_extract_all(html, '[$]</b>[0-9]+,[0-9]'))) AS BIGINT) AS n_cut,
       CASE WHEN sum(len(titles)) > 0
            THEN sum(len(regexp_extract_all(html, '[$]</b>[0-9]+,[0-9]'))) / CAST(sum(len(titles)) AS DOUBLE)
       END AS cut_share
FROM aligned_pages GROUP BY search_term
"""


def sale_rate_by_search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: cleaned listings, sales, sale share and price range."""
    return reports.sale_rate_by_search_term(cleaned(spark, tables_dir))


SALE_RATE_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """
SELECT search_term, count(*) AS n_listings, count(*) FILTER (WHERE sold_ind) AS n_sold,
       count(*) FILTER (WHERE sold_ind) / CAST(count(*) AS DOUBLE) AS sold_rate,
       min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM clean GROUP BY search_term
"""


def term_sale_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon word: listings whose title contains it and their sale share."""
    ensure_checkpoint_dir(spark)
    clean = cleaned(spark, tables_dir).select("ad_title", "sold_ind").checkpoint(eager=True)
    lex = select_lexicon(clean, *TRAIN_BAND).checkpoint(eager=True)
    return reports.term_sale_rates(clean, lex)


def term_sale_rates_by_search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each search term, how often listings with each common title word sell, and those without it."""
    ensure_checkpoint_dir(spark)
    clean = cleaned_within_terms(spark, tables_dir).checkpoint(eager=True)
    words = lexicon_per_group(clean, "search_term", *TRAIN_BAND)
    return reports.term_sale_rates_by_group(clean, words, "search_term")


TERM_SALE_RATES_BY_SEARCH_TERM_SQL = PER_TERM_SQL + """,
kept AS (
  SELECT c.search_term, term, term_count FROM counts c JOIN sizes s USING (search_term)
  WHERE term_count >= CAST(0.04 AS DOUBLE) * n AND term_count <= CAST(0.8 AS DOUBLE) * n
)
SELECT k.search_term, term, term_count, count(*) FILTER (WHERE contains(ad_title, term)) AS n_listings,
       count(*) FILTER (WHERE contains(ad_title, term) AND n_bids <> 0) AS n_sold,
       avg(CAST(n_bids <> 0 AS DOUBLE)) FILTER (WHERE contains(ad_title, term)) AS sold_rate,
       avg(CAST(n_bids <> 0 AS DOUBLE)) FILTER (WHERE NOT contains(ad_title, term)) AS other_rate
FROM kept k JOIN clean c ON c.search_term = k.search_term
GROUP BY ALL
"""


def top_selling_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lexicon words whose listings sell most often."""
    return reports.top_selling_terms(term_sale_rates(spark, tables_dir))


_RATES_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + """,
rates AS (
  SELECT term, term_count,
         (SELECT count(*) FROM clean WHERE contains(ad_title, term)) AS n_listings,
         (SELECT count(*) FROM clean WHERE contains(ad_title, term) AND sold_ind) AS n_sold
  FROM lexicon
)"""

TERM_SALE_RATES_SQL = _RATES_SQL + """
SELECT term, term_count, n_listings, n_sold,
       CASE WHEN n_listings > 0 THEN n_sold / CAST(n_listings AS DOUBLE) END AS sold_rate
FROM rates
"""

TOP_SELLING_SQL = _RATES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sold_rate DESC NULLS LAST, n_listings DESC, term) AS INTEGER) AS rank,
       term, n_listings, sold_rate
FROM (SELECT term, n_listings,
             CASE WHEN n_listings > 0 THEN n_sold / CAST(n_listings AS DOUBLE) END AS sold_rate FROM rates)
ORDER BY rank LIMIT 10
"""


def build_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch request per watched term and page, with its URL.

    Watch-list rows without a usable page count are written to a rejected
    table in a fresh run folder.
    """
    watch = read_watch_terms(spark, tables_dir)
    out = new_run_dir(spark, "build_search_requests", tables_dir)
    reports.rejected_watch_terms(watch).write.mode("errorifexists").parquet(out + "/rejected_watch_terms")
    return reports.build_search_requests(watch)


SEARCH_REQUESTS_SQL = """
SELECT term_id, search_term, CAST(p AS INTEGER) AS page_number,
       'https://auctions.example.net/find?q=' || search_term || '&completed=1&auction=1&per_page=200&page='
         || CAST(p AS VARCHAR) AS url
FROM (SELECT term_id, search_term, unnest(range(1, n_pages + 1)) AS p FROM watch_terms WHERE n_pages >= 1)
"""


def select_stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored pages that answer current fetch requests, each fetch once."""
    requests = reports.build_search_requests(read_watch_terms(spark, tables_dir))
    return reports.select_stored_pages(pages(spark, tables_dir), requests)


STORED_PAGES_SQL = """
SELECT DISTINCT page_id, search_term, page_number, fetched_at, html
FROM result_pages r
WHERE EXISTS (SELECT 1 FROM watch_terms w
              WHERE w.n_pages >= 1 AND w.search_term = r.search_term
                AND r.page_number BETWEEN 1 AND w.n_pages)
"""


def union_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings of every page the watch list asks for, appended into one table with all repeats.

    Misaligned and unreadable pages are set aside in the run folder.
    """
    requests = reports.build_search_requests(read_watch_terms(spark, tables_dir))
    asked = reports.requested_pages(pages(spark, tables_dir), requests)
    run = new_run_dir(spark, "union_listings", tables_dir)
    parse.quarantined_pages(asked).write.parquet(run + "/quarantined_pages")
    return parse.parse_listings(asked, on_mismatch="skip").drop("fetched_at")


UNION_LISTINGS_SQL = with_ctes(PAGES_SQL) + """
SELECT page_id, search_term, page_number, pos, ad_title, n_bids, price FROM listings l
WHERE EXISTS (SELECT 1 FROM watch_terms w
              WHERE w.search_term = l.search_term AND l.page_number BETWEEN 1 AND w.n_pages)
"""


def search_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requestable watch row: requested, stored and missing pages, and fetch count."""
    return reports.search_term_coverage(read_watch_terms(spark, tables_dir), pages(spark, tables_dir))


COVERAGE_SQL = """
SELECT term_id, search_term, n_pages AS n_requested,
       CAST((SELECT count(DISTINCT page_number) FROM result_pages r
             WHERE r.search_term = w.search_term AND r.page_number BETWEEN 1 AND w.n_pages) AS INTEGER) AS n_stored,
       CAST(n_pages - (SELECT count(DISTINCT page_number) FROM result_pages r
             WHERE r.search_term = w.search_term AND r.page_number BETWEEN 1 AND w.n_pages) AS INTEGER) AS n_missing,
       (SELECT count(DISTINCT page_id) FROM result_pages r
        WHERE r.search_term = w.search_term AND r.page_number BETWEEN 1 AND w.n_pages) AS n_fetches
FROM watch_terms w WHERE n_pages >= 1
"""


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be scored, each with its first failing check.

    The list is also written as a quarantine table into a fresh run folder.
    """
    rejected = feature_ops.rejected_requests(read_score_requests(spark, tables_dir))
    out = new_run_dir(spark, "validate_score_requests", tables_dir) + "/quarantined_requests"
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


REJECTED_REQUESTS_SQL = """
SELECT request_id,
       CASE WHEN ad_title IS NULL OR length(ad_title) = 0 THEN 'missing_title'
            WHEN price IS NULL THEN 'missing_price'
            ELSE 'bad_price' END AS reason
FROM score_requests
WHERE ad_title IS NULL OR length(ad_title) = 0 OR price IS NULL
   OR NOT regexp_full_match(regexp_replace(price, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?[0-9]+')
   OR TRY_CAST(regexp_replace(price, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS BIGINT) IS NULL
"""


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays of valid submitted ads from the training lexicon, on the raw title."""
    words = lexicon_words(lexicon(spark, tables_dir))
    return feature_ops.scoring_features(read_score_requests(spark, tables_dir), words, normalize=False)


def scoring_features_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays of valid submitted ads with the title normalised before matching."""
    words = lexicon_words(lexicon(spark, tables_dir))
    return feature_ops.scoring_features(read_score_requests(spark, tables_dir), words, normalize=True)


_EDGE = "'^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$'"


def _scoring_sql(title: str) -> str:
    return with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + f""",
trimmed AS (SELECT request_id, ad_title, regexp_replace(price, {_EDGE}, '', 'g') AS p FROM score_requests),
valid AS (
  SELECT request_id, ad_title, CAST(p AS BIGINT) AS price FROM trimmed
  WHERE ad_title IS NOT NULL AND length(ad_title) > 0 AND regexp_full_match(p, '[+-]?[0-9]+')
    AND TRY_CAST(p AS BIGINT) IS NOT NULL
)
SELECT request_id,
       list_concat([CAST(CAST(price AS FLOAT) AS DOUBLE)],
         coalesce((SELECT list(CASE WHEN contains({title}, term) THEN 1.0 ELSE 0.0 END ORDER BY term_index)
                   FROM lexicon), [])) AS features
FROM valid v
"""


SCORING_FEATURES_SQL = _scoring_sql("v.ad_title")
SCORING_FEATURES_NORMALIZED_SQL = _scoring_sql("regexp_replace(lower(v.ad_title), '[^a-z ]', '', 'g')")


def price_band_sale_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale share per search term and tenth of the term's price range: where the price signal lies."""
    return reports.price_band_sale_rates(cleaned_once(spark, tables_dir))


def near_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: kept listings that differ from another kept listing only in bid count."""
    raw = parse.parse_listings(pages(spark, tables_dir), dedup_copies=False, on_mismatch="skip")
    prepared = clean_ops.label_sold(clean_ops.cast_listing_numbers(clean_ops.normalize_titles(raw)))
    ensure_checkpoint_dir(spark)
    deduped = clean_ops.dedup_listings(prepared).select("search_term", "ad_title", "price")
    return reports.near_duplicate_listings(deduped.checkpoint(eager=True))


NEAR_DUPLICATES_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """,
groups AS (SELECT ad_title, price, count(*) AS n FROM deduped GROUP BY ad_title, price)
SELECT search_term, count(*) AS n_listings, count(*) FILTER (WHERE g.n > 1) AS n_near_duplicates,
       count(*) FILTER (WHERE g.n > 1) / CAST(count(*) AS DOUBLE) AS near_duplicate_share
FROM deduped d JOIN groups g USING (ad_title, price)
GROUP BY search_term
"""


def latest_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per auction in its latest known state, told apart by lot number."""
    return auctions.latest_auctions(parse.whole_listings(pages(spark, tables_dir)))


# Aligned listings with whole numbers and lot numbers.
_WHOLE_SQL = with_ctes(PAGES_SQL, SECTIONS_SQL) + """,
whole AS (
  SELECT page_id, search_term, fetched_at, pos, ad_title,
         CAST(replace(regexp_extract_all(html, '([0-9,]*[0-9]) bid', 1)[i + 1], ',', '') AS BIGINT) AS n_bids,
         CAST(replace(regexp_extract_all(html, '[$]</b>([0-9]+(?:,[0-9]+)*)', 1)[i + 1], ',', '') AS BIGINT) AS price,
         TRY_CAST(regexp_extract(section, '/lot/([0-9]+)', 1) AS BIGINT) AS lot_id
  FROM sections WHERE len(titles) = len(bids) AND len(bids) = len(prices)
)"""

LATEST_AUCTIONS_SQL = _WHOLE_SQL + """,
fetches AS (SELECT lot_id, count(DISTINCT page_id) AS n_fetches FROM whole GROUP BY lot_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, pos DESC) AS r,
         min(fetched_at) OVER (PARTITION BY lot_id) AS first_fetched_at,
         max(fetched_at) OVER (PARTITION BY lot_id) AS last_fetched_at
  FROM whole WHERE lot_id IS NOT NULL
)
SELECT lot_id, search_term, ad_title, n_bids, price, n_bids <> 0 AS sold_ind, n_fetches, first_fetched_at, last_fetched_at
FROM ranked JOIN fetches USING (lot_id) WHERE r = 1
"""


def last_sales_before_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each submitted ad, the last page with sales of its search term that was known when the ad came in."""
    run = new_run_dir(spark, "last_sales_before_request", tables_dir) + "/page_sales"
    auctions.page_sales(parse.whole_listings(pages(spark, tables_dir))).write.parquet(run)
    return auctions.last_sales_before(read_score_requests(spark, tables_dir), spark.read.parquet(run))


LAST_SALES_SQL = _WHOLE_SQL + """,
sales AS (
  SELECT search_term, page_id, fetched_at, count(*) AS n_sales, min(price) AS min_price, avg(price) AS avg_price,
         max(price) AS max_price
  FROM whole WHERE n_bids <> 0 AND fetched_at IS NOT NULL GROUP BY search_term, page_id, fetched_at
)
SELECT request_id, page_id, fetched_at, coalesce(n_sales, 0) AS n_sales, min_price, avg_price, max_price
FROM (SELECT r.request_id, s.*, row_number() OVER (PARTITION BY r.request_id
                                                   ORDER BY s.fetched_at DESC NULLS LAST, s.page_id DESC) AS place
      FROM score_requests r LEFT JOIN sales s ON s.search_term = r.search_term AND s.fetched_at < r.requested_at)
WHERE place = 1
"""


def selling_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each search term, how often listings with two common title words sell, against all its listings."""
    ensure_checkpoint_dir(spark)
    clean = cleaned_within_terms(spark, tables_dir).checkpoint(eager=True)
    return reports.selling_word_pairs(clean, lexicon_per_group(clean, "search_term", *TRAIN_BAND), "search_term")


WORD_PAIRS_SQL = PER_TERM_SQL + """,
kept AS (
  SELECT c.search_term, term FROM counts c JOIN sizes s USING (search_term)
  WHERE term_count >= CAST(0.04 AS DOUBLE) * n AND term_count <= CAST(0.8 AS DOUBLE) * n
),
held AS (
  SELECT DISTINCT t.search_term, page_id, pos, sold, t.term
  FROM (SELECT search_term, page_id, pos, n_bids <> 0 AS sold,
               unnest(regexp_extract_all(ad_title, '[a-z]+')) AS term FROM clean) t
  JOIN kept k ON k.search_term = t.search_term AND k.term = t.term
),
pairs AS (
  SELECT a.search_term, a.term AS word_a, b.term AS word_b, count(*) AS n_listings, count(*) FILTER (WHERE a.sold) AS n_sold
  FROM held a JOIN held b ON a.search_term = b.search_term AND a.page_id = b.page_id AND a.pos = b.pos AND a.term < b.term
  GROUP BY a.search_term, a.term, b.term
),
all_sold AS (SELECT search_term, avg(CAST(n_bids <> 0 AS DOUBLE)) AS share FROM clean GROUP BY search_term)
SELECT search_term, word_a, word_b, n_listings, n_sold, n_sold / CAST(n_listings AS DOUBLE) AS sold_rate,
       CASE WHEN share > 0 THEN n_sold / CAST(n_listings AS DOUBLE) / share END AS lift
FROM pairs JOIN sizes USING (search_term) JOIN all_sold USING (search_term)
WHERE n_listings >= CAST(0.01 AS DOUBLE) * n
"""


def training_request_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's mean over what the model learns from and over what it is asked to score."""
    clean = cleaned_once(spark, tables_dir)
    words = select_lexicon(clean, *TRAIN_BAND).checkpoint(eager=True)
    requests = feature_ops.valid_requests(read_score_requests(spark, tables_dir))
    return reports.training_request_skew(clean, requests, words)


REQUEST_SKEW_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + f""",
trimmed AS (SELECT ad_title, regexp_replace(price, {_EDGE}, '', 'g') AS p FROM score_requests),
valid AS (
  SELECT ad_title, regexp_replace(lower(ad_title), '[^a-z ]', '', 'g') AS plain, CAST(p AS BIGINT) AS price FROM trimmed
  WHERE length(ad_title) > 0 AND regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
)
SELECT 0 AS feature_index, 'price' AS feature, (SELECT CAST(sum(price) AS DOUBLE) / count(*) FROM clean) AS train_mean,
       (SELECT CAST(sum(price) AS DOUBLE) / count(*) FROM valid) AS request_mean,
       (SELECT CAST(sum(price) AS DOUBLE) / count(*) FROM valid) AS normalized_mean
UNION ALL
SELECT term_index + 1, 'has_' || term, (SELECT avg(CAST(contains(ad_title, term) AS DOUBLE)) FROM clean),
       (SELECT avg(CAST(contains(ad_title, term) AS DOUBLE)) FROM valid),
       (SELECT avg(CAST(contains(plain, term) AS DOUBLE)) FROM valid)
FROM lexicon
"""


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each submitted ad, what listings of its search term with a similar title sold for."""
    run = new_run_dir(spark, "comparable_sales", tables_dir)
    latest_auctions(spark, tables_dir).where("sold_ind").write.parquet(run + "/sales")
    requests = feature_ops.valid_requests(read_score_requests(spark, tables_dir)).where("search_term is not null")
    requests = requests.select("request_id", "search_term", "ad_title", requests["price_value"].alias("asked_price"))
    return auctions.comparable_sales(requests, spark.read.parquet(run + "/sales"))


COMPARABLE_SALES_SQL = _WHOLE_SQL + f""",
lots AS (
  SELECT search_term, price, n_bids,
         list_distinct(regexp_extract_all(regexp_replace(lower(ad_title), '[^a-z ]', '', 'g'), '[a-z]+')) AS words
  FROM whole WHERE lot_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, pos DESC) = 1
),
trimmed AS (SELECT *, regexp_replace(price, {_EDGE}, '', 'g') AS p FROM score_requests),
ads AS (
  SELECT request_id, search_term, CAST(p AS BIGINT) AS asked_price,
         list_distinct(regexp_extract_all(regexp_replace(lower(ad_title), '[^a-z ]', '', 'g'), '[a-z]+')) AS words
  FROM trimmed
  WHERE search_term IS NOT NULL AND length(ad_title) > 0 AND regexp_full_match(p, '[+-]?[0-9]+')
    AND TRY_CAST(p AS BIGINT) IS NOT NULL
)
SELECT request_id, asked_price, count(l.price) AS n_sales, count(*) FILTER (WHERE l.price >= asked_price) AS n_at_or_above,
       min(l.price) AS min_price, median(l.price) AS median_price, max(l.price) AS max_price
FROM ads a LEFT JOIN lots l ON l.search_term = a.search_term AND n_bids <> 0 AND len(a.words) > 0
  AND 5 * len(list_intersect(a.words, l.words)) >= 3 * len(list_distinct(list_concat(a.words, l.words)))
GROUP BY request_id, asked_price
"""
