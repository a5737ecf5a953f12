"""Building blocks shared by the jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import clean as clean_ops
from gavel.operators import lexicon as lexicon_ops
from gavel.operators import parse
from gavel.session import ensure_checkpoint_dir
from gavel.sources.tables import read_result_pages

TRAIN_BAND = (0.04, 0.8)
DEFAULT_BAND = (0.01, 0.9)


def pages(spark: SparkSession, tables_dir: str, search_term: str | None = None) -> DataFrame:
    """Stored pages of every search term, or of one (compared as an exact string)."""
    stored = read_result_pages(spark, tables_dir)
    return stored if search_term is None else stored.where(F.col("search_term") == search_term)


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of every aligned page, each page_id once."""
    return parse.parse_listings(pages(spark, tables_dir), on_mismatch="skip")


def cleaned(spark: SparkSession, tables_dir: str, search_term: str | None = None) -> DataFrame:
    """Cleaned listings. Fetch copies need no separate pass: they fall into their dedup group."""
    raw = parse.parse_listings(pages(spark, tables_dir, search_term), dedup_copies=False, on_mismatch="skip")
    return clean_ops.clean_listings(raw)


def cleaned_within_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings of each search term on its own: repeats are removed within the term only."""
    raw = parse.parse_listings(pages(spark, tables_dir), dedup_copies=False, on_mismatch="skip")
    return clean_ops.clean_listings(raw, within=["search_term"])


def cleaned_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings written once to the checkpoint folder.

    For jobs that read the cleaned listings more than once (learn the
    lexicon, then use it): one parse instead of one per read.
    """
    ensure_checkpoint_dir(spark)
    return cleaned(spark, tables_dir).checkpoint(eager=True)


def lexicon(spark: SparkSession, tables_dir: str, band=TRAIN_BAND) -> DataFrame:
    return lexicon_ops.select_lexicon(cleaned(spark, tables_dir), *band)


# DuckDB reference SQL shared by the preparation queries: distinct pages, the
# three match lists, aligned listings, and cleaned listings. The views
# result_pages, watch_terms and score_requests hold the stored tables.
PAGES_SQL = """
pages AS (
  SELECT DISTINCT page_id, search_term, page_number, fetched_at, html FROM result_pages
),
fields AS (
  SELECT page_id, search_term, page_number, fetched_at, html,
         regexp_extract_all(html, 'alt=''([^'']*)', 1) AS titles,
         regexp_extract_all(html, '([0-9]+) bid', 1) AS bids,
         regexp_extract_all(html, '[$]</b>([0-9]+)', 1) AS prices
  FROM pages
),
aligned_pages AS (
  SELECT * FROM fields
  WHERE html IS NOT NULL AND len(titles) = len(bids) AND len(bids) = len(prices)
),
listings AS (
  SELECT page_id, search_term, page_number, fetched_at, CAST(i AS INTEGER) AS pos,
         titles[i + 1] AS ad_title, bids[i + 1] AS n_bids, prices[i + 1] AS price
  FROM (SELECT *, unnest(range(len(titles))) AS i FROM aligned_pages)
)"""

CLEAN_SQL = """
prepared AS (
  SELECT page_id, pos, search_term,
         regexp_replace(lower(ad_title), '[^a-z ]', '', 'g') AS ad_title,
         CAST(n_bids AS BIGINT) AS n_bids, CAST(price AS BIGINT) AS price
  FROM listings
),
deduped AS (
  SELECT page_id, pos, search_term, ad_title, n_bids, price, n_bids <> 0 AS sold_ind
  FROM prepared
  QUALIFY row_number() OVER (PARTITION BY ad_title, n_bids, price ORDER BY page_id, pos) = 1
),
clean AS (
  SELECT page_id, pos, search_term, ad_title, price, sold_ind FROM deduped
)"""

TERMS_SQL = """
tokens AS (
  SELECT page_id, pos, unnest(regexp_extract_all(ad_title, '[a-z]+')) AS term FROM clean
),
counts AS (
  SELECT term, count(*) AS term_count FROM tokens GROUP BY term
),
n_clean AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM clean)"""


def lexicon_sql(lo: float, hi: float, name: str = "lexicon") -> str:
    """A CTE of the band lexicon for the DuckDB reference SQL."""
    return f"""
{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term, term_count
  FROM counts, n_clean
  WHERE term_count >= CAST({lo!r} AS DOUBLE) * n AND term_count <= CAST({hi!r} AS DOUBLE) * n
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# Listings cleaned within each search term, and their word counts.
PER_TERM_SQL = with_ctes(PAGES_SQL) + """,
prepared AS (
  SELECT page_id, pos, search_term,
         regexp_replace(lower(ad_title), '[^a-z ]', '', 'g') AS ad_title,
         CAST(n_bids AS BIGINT) AS n_bids, CAST(price AS BIGINT) AS price
  FROM listings
),
clean AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY search_term, ad_title, n_bids, price ORDER BY page_id, pos) = 1
),
sizes AS (SELECT search_term, CAST(count(*) AS DOUBLE) AS n FROM clean GROUP BY search_term),
counts AS (
  SELECT search_term, term, count(*) AS term_count
  FROM (SELECT search_term, unnest(regexp_extract_all(ad_title, '[a-z]+')) AS term FROM clean)
  GROUP BY search_term, term
)"""
