"""Streaming and merge jobs run to completion over the stored tables.

Each job streams its stored table, a Parquet file or a folder of them, through the
streaming operators of :mod:`gavel.streaming.pages` with an available-now trigger and
returns the content of its output table. Table and checkpoint stay where they are, so the
next run takes up only files that have arrived since. When a file that was taken up has
been replaced or is gone, the job starts anew in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.time import utc_instant
from gavel.operators import merge
from gavel.operators import parse
from gavel.operators.model import BundleNotFound, latest_bundle_path, latest_table, save_table_version
from gavel.plans.common import PAGES_SQL, pages, with_ctes
from gavel.plans.training import bundle_store
from gavel.session import new_run_dir, stream_dir
from gavel.sources.tables import table_path
from gavel.streaming import pages as streaming

# Fetch-time boundary of the merge job: the existing table holds older pages.
MERGE_BOUNDARY = "2026-05-01 00:00:00"


def _page_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming.read_table_stream(spark, table_path(tables_dir, "result_pages"), schemas.RESULT_PAGES)


def _run_folder(spark: SparkSession, job: str, tables_dir: str, table: str = "result_pages") -> str:
    """Where a job's output and progress are: the folder of its last run while all files of that run are as they were."""
    home = stream_dir(spark, job, tables_dir)
    content = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").load(table_path(tables_dir, table)).select(content)
    folder = f"{home}/{uuid.uuid4().hex[:12]}"
    try:
        taken = latest_table(spark, home + "/files")
        if taken.join(files, content, "left_anti").isEmpty() and (last := taken.first()):
            folder = last["folder"]
    except BundleNotFound:
        pass
    save_table_version(files.withColumn("folder", F.lit(folder)), home + "/files")
    return folder


def incremental_ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest stored pages as a resumable stream into a listings table."""
    run = _run_folder(spark, "incremental_ingest_pages", tables_dir)
    streaming.ingest_stream(_page_stream(spark, tables_dir), run + "/table", run + "/checkpoint")
    return streaming.read_ingested(spark, run + "/table")


def streaming_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the cleaned, deduplicated listings current as pages stream in."""
    run = _run_folder(spark, "streaming_clean_listings", tables_dir)
    streaming.clean_stream(_page_stream(spark, tables_dir), run + "/table", run + "/checkpoint")
    return streaming.read_clean(spark, run + "/table")


def streaming_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running title word counts over the cleaned listings as pages stream in."""
    run = _run_folder(spark, "streaming_term_counts", tables_dir)
    streaming.term_count_stream(_page_stream(spark, tables_dir), run + "/table", run + "/checkpoint")
    return streaming.read_term_counts(spark, run + "/table")


def streaming_page_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page, unreadable, misaligned and listing counts by fetch time."""
    run = _run_folder(spark, "streaming_page_quality_hourly", tables_dir)
    streaming.hourly_quality_stream(_page_stream(spark, tables_dir), run + "/table", run + "/checkpoint")
    return streaming.read_hourly_quality(spark, run + "/table")


PAGE_QUALITY_HOURLY_SQL = with_ctes(PAGES_SQL) + """
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS n_pages,
       count(*) FILTER (WHERE html IS NULL) AS n_null_html,
       count(*) FILTER (WHERE html IS NOT NULL
                        AND NOT (len(titles) = len(bids) AND len(bids) = len(prices))) AS n_misaligned,
       CAST(coalesce(sum(len(titles)) FILTER (WHERE html IS NOT NULL AND len(titles) = len(bids)
                                     AND len(bids) = len(prices)), 0) AS BIGINT) AS n_listings
FROM fields WHERE fetched_at IS NOT NULL GROUP BY 1
"""


def streaming_daily_sale_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily listing and sale counts per search term by fetch day."""
    run = _run_folder(spark, "streaming_daily_sale_counts", tables_dir)
    streaming.daily_sales_stream(_page_stream(spark, tables_dir), run + "/table", run + "/checkpoint")
    return streaming.read_daily_sales(spark, run + "/table")


DAILY_SALE_COUNTS_SQL = with_ctes(PAGES_SQL) + """
SELECT CAST(fetched_at AS DATE) AS day, search_term, count(DISTINCT page_id) AS n_pages,
       count(*) AS n_listings, count(*) FILTER (WHERE CAST(n_bids AS BIGINT) <> 0) AS n_sold
FROM listings WHERE fetched_at IS NOT NULL GROUP BY 1, 2
"""


def streaming_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score submitted ads as a resumable stream with the saved bundle.

    The first run takes the newest bundle (BundleNotFound when none was trained);
    later runs keep it, so that all scores of the table come from one model.
    """
    run = _run_folder(spark, "streaming_score_requests", tables_dir, "score_requests")
    try:
        path = latest_table(spark, run + "/bundle").first()["bundle_path"]
    except BundleNotFound:
        path = latest_bundle_path(spark, bundle_store(spark, tables_dir))
        save_table_version(spark.createDataFrame([(path,)], "bundle_path string"), run + "/bundle")
    stream = streaming.read_table_stream(spark, table_path(tables_dir, "score_requests"), schemas.SCORE_REQUESTS)
    streaming.score_stream(stream, PipelineModel.load(path), run + "/table", run + "/checkpoint")
    return streaming.read_scores(spark, run + "/table")


def merge_new_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert listings of a batch of fetched pages into an existing listings table.

    The existing table holds the listings of pages fetched before May 2026;
    the batch is every stored page. Only the parts of the table that the batch
    touches are written anew.
    """
    run = new_run_dir(spark, "merge_new_pages", tables_dir)
    stored = pages(spark, tables_dir)
    older = stored.where(F.col("fetched_at") < utc_instant(MERGE_BOUNDARY))
    table = merge.PartedTable(spark, run + "/listings", schemas.LISTINGS, merge.LISTING_KEY)
    table.merge(parse.parse_listings(older, dedup_copies=False, on_mismatch="skip"))
    table.merge(parse.parse_listings(stored, dedup_copies=False, on_mismatch="skip"))
    return table.read()
