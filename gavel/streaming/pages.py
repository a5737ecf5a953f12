"""Streaming jobs over arriving result pages and score requests.

Pages arrive as Parquet files in a folder. Every job reads them with
``readStream``, keeps its progress in a checkpoint folder, and can be stopped
and started again: the checkpoint replays at most the unfinished micro-batch,
and the sinks (:mod:`gavel.streaming.sinks`) or Spark's own state store make
that replay harmless. Late pages are never dropped: no job sets a watermark,
so windows and groups stay open for rows that arrive weeks late.

Streaming state is keyed (page_id, listing group, term or window) and spread
over the cluster by Spark's state store; the RocksDB provider keeps large
state off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import schemas
from gavel.functions.text import title_tokens
from gavel.functions.time import utc_day
from gavel.operators import clean as clean_ops
from gavel.operators import parse
from gavel.operators.features import rejected_requests, valid_requests
from gavel.streaming.sinks import CommitLogTable

QUARANTINE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_titles", T.IntegerType()),
        T.StructField("n_bids", T.IntegerType()),
        T.StructField("n_prices", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

GROUP_KEY = ["ad_title", "n_bids", "price"]
# Micro-batches between two compactions of a table whose newer rows replace older ones.
COMPACT_EVERY = 20


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, file_glob: str = "*", files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files in the folders that ``source`` names whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream of a stored table, whether it is one Parquet file or a folder of them.

    Spark streams a single file only where a pattern finds it, so the last letter becomes one.
    """
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _keep_current(sink: CommitLogTable, merge: Callable[[DataFrame], DataFrame], compact_every: int):
    """Write micro-batches to ``sink``, and every ``compact_every`` of them store what ``merge`` makes of all rows."""

    def process(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            sink.compact(merge, batch_id)

    return process


def _largest_counts(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """The newest row of every key in a table of running counts: counts only grow, so it has the largest ones."""

    def merge(rows: DataFrame) -> DataFrame:
        counts = [c for c in rows.columns if c not in (*keys, "_batch")]
        return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in counts])

    return merge


# ---------------------------------------------------------------- ingestion


def ingest_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Parse arriving pages into the listings table at ``table``; quarantine the rest.

    Streaming deduplication on page_id lets every page through once, across
    batches and restarts: the state store keeps only the keys seen, so no
    batch rereads the table. Listings of aligned pages are appended, and
    misaligned or unreadable pages go to ``table``/quarantine.
    """
    spark = stream.sparkSession
    listings = CommitLogTable(spark, f"{table}/listings", schemas.LISTINGS)
    quarantine = CommitLogTable(spark, f"{table}/quarantine", QUARANTINE)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one parse and one look-up of the page ids.
        fields = parse.page_fields(batch).persist()
        quarantine.write_batch(parse.quarantine_from_fields(fields), batch_id)
        listings.write_batch(parse.listings_from_fields(fields), batch_id)
        fields.unpersist()

    fresh = stream.dropDuplicates(["page_id"])
    return _run(fresh.writeStream.foreachBatch(process), checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return CommitLogTable(spark, f"{table}/listings", schemas.LISTINGS).read().drop("_batch")


# ---------------------------------------------------------------- cleaned listings

CLEAN_STATE = T.StructType(
    [
        T.StructField("ad_title", T.StringType()),
        T.StructField("n_bids", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("search_term", T.StringType()),
    ]
)


def _prepared(stream: DataFrame) -> DataFrame:
    raw = parse.parse_listings(stream, dedup_copies=False, on_mismatch="skip")
    return clean_ops.cast_listing_numbers(clean_ops.normalize_titles(raw))


def _first_of_groups(rows: DataFrame) -> DataFrame:
    """The listing with the smallest key of every group."""
    groups = rows.groupBy(*GROUP_KEY).agg(F.min(F.struct("page_id", "pos", "search_term")).alias("k"))
    return groups.select(*GROUP_KEY, "k.page_id", "k.pos", "k.search_term")


def clean_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Keep, per (normalised title, bid count, price), the listing with the smallest key.

    A streaming aggregation holds the current representative of every group;
    each micro-batch upserts the groups it touched. Representatives only ever
    move to a smaller key, so the table's current row of a group is the
    smallest one written for it. Every ``compact_every`` batches the table is
    compacted to one row a group.
    """
    spark = stream.sparkSession
    sink = CommitLogTable(spark, table, CLEAN_STATE)
    updates = _first_of_groups(_prepared(stream))

    process = _keep_current(sink, _first_of_groups, compact_every)
    return _run(updates.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned listings table: the current representative of every group."""
    rows = CommitLogTable(spark, table, CLEAN_STATE).read()
    return _first_of_groups(rows).select(
        "page_id", "pos", "search_term", "ad_title", "price", (F.col("n_bids") != 0).alias("sold_ind")
    )


# ---------------------------------------------------------------- running word counts

TERM_STATE = T.StructType([T.StructField("term", T.StringType()), T.StructField("term_count", T.LongType())])
_current_terms = _largest_counts("term")


def term_count_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Running occurrences of each title word over deduplicated listings.

    Streaming dedup on the listing group lets a repeated listing through
    once; a streaming count per word follows. Counts only grow, so the
    newest value of a word is its largest.
    """
    spark = stream.sparkSession
    sink = CommitLogTable(spark, table, TERM_STATE)
    firsts = _prepared(stream).dropDuplicates(GROUP_KEY)
    counts = (
        firsts.select(F.explode(title_tokens("ad_title")).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )

    process = _keep_current(sink, _current_terms, compact_every)
    return _run(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_term_counts(spark: SparkSession, table: str) -> DataFrame:
    return _current_terms(CommitLogTable(spark, table, TERM_STATE).read())


# ---------------------------------------------------------------- page-level counts over time


def page_facts_stream(stream: DataFrame) -> DataFrame:
    """One row per arriving page_id (copies dropped by streaming dedup) with its counts."""
    fields = parse.with_fields(stream.where(F.col("fetched_at").isNotNull()))
    sold = F.size(F.filter(F.col("bids"), lambda b: b.cast("long") != 0))
    facts = fields.select(
        "page_id",
        "search_term",
        "fetched_at",
        F.col("html").isNull().alias("null_html"),
        "aligned",
        F.when(F.col("aligned"), F.col("n_titles")).otherwise(0).cast("long").alias("n_listings"),
        F.when(F.col("aligned"), sold).otherwise(0).cast("long").alias("n_sold"),
    )
    return facts.dropDuplicates(["page_id"])


HOURLY_STATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_pages", T.LongType()),
        T.StructField("n_null_html", T.LongType()),
        T.StructField("n_misaligned", T.LongType()),
        T.StructField("n_listings", T.LongType()),
    ]
)
_current_hours = _largest_counts("window_start")


def hourly_quality_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Per UTC hour of fetch time: pages, unreadable pages, misaligned pages, listings."""
    spark = stream.sparkSession
    sink = CommitLogTable(spark, table, HOURLY_STATE)
    hourly = (
        page_facts_stream(stream)
        .groupBy(F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.count_if(F.col("null_html")).alias("n_null_html"),
            F.count_if(~F.col("null_html") & ~F.col("aligned")).alias("n_misaligned"),
            F.sum("n_listings").alias("n_listings"),
        )
        .select(F.col("w.start").alias("window_start"), "n_pages", "n_null_html", "n_misaligned", "n_listings")
    )

    process = _keep_current(sink, _current_hours, compact_every)
    return _run(hourly.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_hourly_quality(spark: SparkSession, table: str) -> DataFrame:
    """The newest value of every hour (all counts only grow)."""
    return _current_hours(CommitLogTable(spark, table, HOURLY_STATE).read())


DAILY_STATE = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("n_pages", T.LongType()),
        T.StructField("n_listings", T.LongType()),
        T.StructField("n_sold", T.LongType()),
    ]
)
_current_days = _largest_counts("day", "search_term")


def daily_sales_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
):
    """Per UTC fetch day and search term: pages with listings, listings, sold listings."""
    spark = stream.sparkSession
    sink = CommitLogTable(spark, table, DAILY_STATE)
    daily = (
        page_facts_stream(stream)
        .where(F.col("n_listings") > 0)
        .groupBy(utc_day("fetched_at").alias("day"), "search_term")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.sum("n_listings").alias("n_listings"),
            F.sum("n_sold").alias("n_sold"),
        )
    )

    process = _keep_current(sink, _current_days, compact_every)
    return _run(daily.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    return _current_days(CommitLogTable(spark, table, DAILY_STATE).read())


# ---------------------------------------------------------------- scoring

SCORES = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("sold_probability", T.DoubleType())])
REJECTED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("reason", T.StringType())])


def score_stream(stream: DataFrame, model, table: str, checkpoint: str, available_now: bool = True):
    """Score arriving requests with one loaded bundle; quarantine invalid ones.

    The bundle is loaded by the caller once per run and used by every
    micro-batch; committed batches are never scored again.
    """
    from gavel.operators.model import score_listings

    spark = stream.sparkSession
    scores = CommitLogTable(spark, f"{table}/scores", SCORES)
    rejected = CommitLogTable(spark, f"{table}/quarantine", REJECTED)

    def process(batch: DataFrame, batch_id: int) -> None:
        rejected.write_batch(rejected_requests(batch), batch_id)
        valid = valid_requests(batch).select("request_id", "ad_title", F.col("price_value").alias("price"))
        scores.write_batch(score_listings(model, valid).select("request_id", "sold_probability"), batch_id)

    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    return CommitLogTable(spark, f"{table}/scores", SCORES).read().drop("_batch")
