"""Jobs that turn stored result pages into cleaned listings and title words.

Each public function takes a session and the folder holding the stored
tables and returns the job's result as a DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over the stored tables; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators import clean as clean_ops
from gavel.operators import features as feature_ops
from gavel.operators import lexicon as lexicon_ops
from gavel.operators import parse
from gavel.plans.common import (
    CLEAN_SQL,
    DEFAULT_BAND,
    PAGES_SQL,
    PER_TERM_SQL,
    TERMS_SQL,
    TRAIN_BAND,
    cleaned,
    cleaned_once,
    cleaned_within_terms,
    lexicon,
    listings,
    lexicon_sql,
    pages,
    with_ctes,
)
from gavel.session import new_run_dir

# ---------------------------------------------------------------- extraction


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single-quoted alt value of every stored page, numbered in page order."""
    return parse.extracted_titles(pages(spark, tables_dir))


def extract_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid-count digit run of every stored page, numbered in page order."""
    return parse.extracted_bids(pages(spark, tables_dir))


def extract_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole-dollar price of every stored page, numbered in page order."""
    return parse.extracted_prices(pages(spark, tables_dir))


def _extract_sql(field: str, name: str) -> str:
    return with_ctes(PAGES_SQL) + f"""
SELECT page_id, CAST(i AS INTEGER) AS pos, {field}[i + 1] AS {name}
FROM (SELECT page_id, {field}, unnest(range(len({field}))) AS i FROM fields WHERE html IS NOT NULL)
"""


EXTRACTED_TITLES_SQL = _extract_sql("titles", "ad_title")
EXTRACTED_BIDS_SQL = _extract_sql("bids", "n_bids")
EXTRACTED_PRICES_SQL = _extract_sql("prices", "price")


def check_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page: the three match counts and whether they line up."""
    return parse.check_alignment(pages(spark, tables_dir))


ALIGNMENT_SQL = with_ctes(PAGES_SQL) + """
SELECT page_id, search_term, page_number,
       CASE WHEN html IS NULL THEN NULL ELSE CAST(len(titles) AS INTEGER) END AS n_titles,
       CASE WHEN html IS NULL THEN NULL ELSE CAST(len(bids) AS INTEGER) END AS n_bids,
       CASE WHEN html IS NULL THEN NULL ELSE CAST(len(prices) AS INTEGER) END AS n_prices,
       coalesce(html IS NOT NULL AND len(titles) = len(bids) AND len(bids) = len(prices), false) AS aligned
FROM fields
"""


# ---------------------------------------------------------------- ingestion


def write_listings(listings: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the listings table (partitioned by search_term) and the quarantine table.

    Listings are range-partitioned on (search_term, page_id, pos) before the
    copy dedup, so one shuffle both removes copies and hands every writer a
    contiguous key range: a hot term is split across writers by page_id, and
    each writer opens files for only a few terms.
    """
    layout = listings.repartitionByRange("search_term", "page_id", "pos").dropDuplicates(
        ["search_term", "page_id", "pos"]
    )
    listings_path = f"{out_dir}/listings"
    quarantine_path = f"{out_dir}/quarantined_pages"
    layout.write.mode("errorifexists").partitionBy("search_term").parquet(listings_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return listings_path, quarantine_path


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read a written listings table back with its declared schema."""
    return spark.read.schema(schemas.LISTINGS).parquet(path).select(*schemas.LISTING_COLUMNS)


def ingest_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every stored page into listings; set misaligned and unreadable pages aside.

    Writes the listings table and the quarantine table into a fresh run
    folder, so a rerun after a stop starts from nothing and cannot leave
    partial or doubled rows, then returns the written listings.
    """
    out_dir = new_run_dir(spark, "ingest_result_pages", tables_dir)
    fields = parse.page_fields(pages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        listings_path, _ = write_listings(
            parse.listings_from_fields(fields), parse.quarantine_from_fields(fields), out_dir
        )
    finally:
        fields.unpersist()
    return read_listings(spark, listings_path)


LISTINGS_SQL = with_ctes(PAGES_SQL) + """
SELECT page_id, search_term, page_number, fetched_at, pos, ad_title, n_bids, price FROM listings
"""


def recover_misaligned_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings of misaligned pages, each put together from its own section of the page.

    Sections without exactly one bid count and one price are set aside in the run folder.
    """
    run = new_run_dir(spark, "recover_misaligned_pages", tables_dir)
    parse.page_sections(pages(spark, tables_dir)).write.parquet(run + "/sections")
    sections = spark.read.parquet(run + "/sections")
    parse.rejected_sections(sections).write.parquet(run + "/quarantined_sections")
    return parse.recovered_listings(sections)


# Cuts pages at "alt='", which gives a title and its section in each piece but the first.
SECTIONS_SQL = """
pieces AS (
  SELECT page_id, search_term, page_number, fetched_at, html, titles, bids, prices,
         unnest(string_split(html, 'alt=''')[2:]) AS piece, unnest(range(len(titles))) AS i
  FROM fields WHERE html IS NOT NULL
),
sections AS (
  SELECT *, CAST(i AS INTEGER) AS pos, titles[i + 1] AS ad_title, substr(piece, length(titles[i + 1]) + 1) AS section
  FROM pieces
)"""

RECOVERED_LISTINGS_SQL = with_ctes(PAGES_SQL, SECTIONS_SQL) + """,
found AS (
  SELECT *, regexp_extract_all(section, '([0-9]+) bid', 1) AS b, regexp_extract_all(section, '[$]</b>([0-9]+)', 1) AS p
  FROM sections WHERE NOT (len(titles) = len(bids) AND len(bids) = len(prices))
)
SELECT page_id, search_term, page_number, fetched_at, pos, ad_title, b[1] AS n_bids, p[1] AS price
FROM found WHERE len(b) = 1 AND len(p) = 1
"""


def parse_listings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page parser that refuses any page whose fields do not line up.

    Fails on the first misaligned or unreadable page and names its page_id;
    on a table of aligned pages only, returns the listings.
    """
    return parse.parse_listings(pages(spark, tables_dir), on_mismatch="error")


# ---------------------------------------------------------------- cleaning


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings(spark, tables_dir)


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed title lower-cased with everything but a-z and spaces deleted."""
    return clean_ops.normalize_titles(_listings(spark, tables_dir)).select("page_id", "pos", "ad_title")


NORMALIZED_TITLES_SQL = with_ctes(PAGES_SQL) + """
SELECT page_id, pos, regexp_replace(lower(ad_title), '[^a-z ]', '', 'g') AS ad_title FROM listings
"""


def cast_listing_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid count and price of each parsed listing as 64-bit integers."""
    return clean_ops.cast_listing_numbers(_listings(spark, tables_dir)).select("page_id", "pos", "n_bids", "price")


CAST_NUMBERS_SQL = with_ctes(PAGES_SQL) + """
SELECT page_id, pos, CAST(n_bids AS BIGINT) AS n_bids, CAST(price AS BIGINT) AS price FROM listings
"""


def label_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sold label of each parsed listing: at least one bid."""
    cast = clean_ops.cast_listing_numbers(_listings(spark, tables_dir))
    return clean_ops.label_sold(cast).select("page_id", "pos", "n_bids", "sold_ind")


SOLD_LABELS_SQL = with_ctes(PAGES_SQL) + """
SELECT page_id, pos, CAST(n_bids AS BIGINT) AS n_bids, CAST(n_bids AS BIGINT) <> 0 AS sold_ind FROM listings
"""


def dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing per (normalised title, bid count, price): the smallest key."""
    raw = parse.parse_listings(pages(spark, tables_dir), dedup_copies=False, on_mismatch="skip")
    prepared = clean_ops.label_sold(clean_ops.cast_listing_numbers(clean_ops.normalize_titles(raw)))
    return clean_ops.dedup_listings(prepared).select("page_id", "pos", "ad_title", "n_bids", "price", "sold_ind")


DEDUPED_LISTINGS_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """
SELECT page_id, pos, ad_title, n_bids, price, sold_ind FROM deduped
"""


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listings: normalised, converted, labelled, deduplicated, bid count dropped.

    Writes the cleaned table into a fresh run folder and returns it.
    """
    out = new_run_dir(spark, "clean_listings", tables_dir) + "/clean_listings"
    cleaned(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.CLEAN_LISTINGS).parquet(out)


CLEAN_LISTINGS_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """
SELECT page_id, pos, search_term, ad_title, price, sold_ind FROM clean
"""


def number_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings numbered 0..N-1 in (page_id, pos) order."""
    return clean_ops.number_listings(cleaned(spark, tables_dir).select("page_id", "pos")).select(
        "page_id", "pos", "row_id"
    )


NUMBERED_LISTINGS_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """
SELECT page_id, pos, CAST(row_number() OVER (ORDER BY page_id, pos) - 1 AS BIGINT) AS row_id FROM clean
"""


# ---------------------------------------------------------------- title words


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each cleaned title, in order, repeats kept."""
    return lexicon_ops.tokenize_titles(cleaned(spark, tables_dir))


TOKENS_SQL = with_ctes(PAGES_SQL, CLEAN_SQL) + """
SELECT page_id, pos, CAST(i AS INTEGER) AS token_index, w[i + 1] AS token
FROM (SELECT page_id, pos, w, unnest(range(len(w))) AS i
      FROM (SELECT page_id, pos, regexp_extract_all(ad_title, '[a-z]+') AS w FROM clean))
"""


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of each word over the cleaned titles."""
    return lexicon_ops.term_counts(cleaned(spark, tables_dir))


TERM_COUNTS_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL) + """
SELECT term, term_count FROM counts
"""


def select_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training lexicon: words occurring between 4% and 80% of N times."""
    return lexicon(spark, tables_dir, TRAIN_BAND)


def select_lexicon_default_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon with the vectoriser's default band, 1% to 90% of N."""
    return lexicon(spark, tables_dir, DEFAULT_BAND)


LEXICON_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + """
SELECT term_index, term, term_count FROM lexicon
"""

LEXICON_DEFAULT_BAND_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*DEFAULT_BAND)) + """
SELECT term_index, term, term_count FROM lexicon
"""


def lexicon_band_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon size for every band in {0.01, 0.02, 0.04, 0.08} x {0.5, 0.8, 0.9}."""
    return lexicon_ops.lexicon_band_sweep(cleaned(spark, tables_dir))


BAND_SWEEP_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL) + """,
bands AS (
  SELECT CAST(lo AS DOUBLE) AS tf_min, CAST(hi AS DOUBLE) AS tf_max
  FROM (VALUES (0.01), (0.02), (0.04), (0.08)) a(lo), (VALUES (0.5), (0.8), (0.9)) b(hi)
)
SELECT tf_min, tf_max,
       CAST((SELECT count(*) FROM counts, n_clean
             WHERE term_count >= tf_min * n AND term_count <= tf_max * n) AS INTEGER) AS n_terms
FROM bands
"""


def lexicon_per_search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lexicon per search term, from that term's listings deduplicated within it."""
    return lexicon_ops.lexicon_per_group(cleaned_within_terms(spark, tables_dir), "search_term", *TRAIN_BAND)


LEXICON_PER_TERM_SQL = PER_TERM_SQL + """
SELECT c.search_term,
       CAST(row_number() OVER (PARTITION BY c.search_term ORDER BY term_count DESC, term) - 1 AS INTEGER)
         AS term_index,
       term, term_count
FROM counts c JOIN sizes s USING (search_term)
WHERE term_count >= CAST(0.04 AS DOUBLE) * n AND term_count <= CAST(0.8 AS DOUBLE) * n
"""


# ---------------------------------------------------------------- features


def _train_terms(clean: DataFrame) -> Column:
    return lexicon_ops.lexicon_words(lexicon_ops.select_lexicon(clean, *TRAIN_BAND))


def term_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned listing and lexicon word: does the title contain the word."""
    clean = cleaned_once(spark, tables_dir)
    return feature_ops.term_indicators(clean, _train_terms(clean))


TERM_INDICATORS_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + """
SELECT page_id, pos, term, contains(ad_title, term) AS present FROM clean, lexicon
"""


def vectorize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, label and the lexicon's presence flags of each cleaned listing."""
    clean = cleaned_once(spark, tables_dir)
    return feature_ops.vectorize_titles(clean, _train_terms(clean))


VECTORIZED_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + """
SELECT page_id, pos, price, sold_ind,
       coalesce((SELECT list(contains(c.ad_title, term) ORDER BY term_index) FROM lexicon), []) AS indicators
FROM clean c
"""


def wide_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, label and one boolean column has_<word> per lexicon word."""
    clean = cleaned_once(spark, tables_dir)
    words = lexicon_ops.collect_lexicon(lexicon_ops.select_lexicon(clean, *TRAIN_BAND))
    return feature_ops.wide_feature_table(clean, words)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows: a double feature array (price, then flags) and a 0/1 label."""
    clean = cleaned_once(spark, tables_dir)
    return feature_ops.assemble_features(clean, _train_terms(clean))


ASSEMBLED_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + """
SELECT page_id, pos,
       list_concat([CAST(CAST(price AS FLOAT) AS DOUBLE)],
         coalesce((SELECT list(CASE WHEN contains(c.ad_title, term) THEN 1.0 ELSE 0.0 END ORDER BY term_index)
                   FROM lexicon), [])) AS features,
       CASE WHEN sold_ind THEN 1.0 ELSE 0.0 END AS label
FROM clean c
"""


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the feature slots: price, then has_<word> in lexicon order."""
    return feature_ops.feature_names(lexicon(spark, tables_dir))


FEATURE_NAMES_SQL = with_ctes(PAGES_SQL, CLEAN_SQL, TERMS_SQL, lexicon_sql(*TRAIN_BAND)) + """
SELECT 0 AS feature_index, 'price' AS feature
UNION ALL
SELECT CAST(term_index + 1 AS INTEGER), 'has_' || term FROM lexicon
"""


# ---------------------------------------------------------------- approximate summaries


def approx_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the frequent words, each high by at most 7e-6 of all words."""
    return lexicon_ops.approx_term_counts(cleaned(spark, tables_dir))


def approx_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training lexicon from the approximate word counts."""
    return lexicon_ops.approx_lexicon(cleaned(spark, tables_dir), *TRAIN_BAND)


def approx_distinct_titles_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct normalised titles per search term (HyperLogLog++).

    Repeated listings do not change a distinct count, so fetch copies need no
    dedup pass, and the sketches merge map-side for the hot term.
    """
    raw = parse.parse_listings(pages(spark, tables_dir), dedup_copies=False, on_mismatch="skip")
    titles = clean_ops.normalize_titles(raw)
    return titles.groupBy("search_term").agg(
        F.approx_count_distinct("ad_title", rsd=0.004).cast("long").alias("n_distinct_titles")
    )


def approx_price_quantiles_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of cleaned prices per search term."""
    clean = cleaned(spark, tables_dir)
    return clean.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile_approx("price", [0.5, 0.9], 10000).alias("q"),
    ).select("search_term", "n_listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
