"""Readers for the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas


# A request table larger than this is joined to the pages without a broadcast.
REQUEST_BROADCAST_LIMIT = 1_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fetches of search-result pages. Copies of a page share its page_id."""
    return spark.read.schema(schemas.RESULT_PAGES).parquet(table_path(tables_dir, "result_pages"))


def read_watch_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch list of search terms and the number of pages wanted for each."""
    return spark.read.schema(schemas.WATCH_TERMS).parquet(table_path(tables_dir, "watch_terms"))


def read_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads submitted for a sale-probability score."""
    return spark.read.schema(schemas.SCORE_REQUESTS).parquet(table_path(tables_dir, "score_requests"))


def read_auction_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price that the seller of each auction asked when it opened."""
    return spark.read.schema(schemas.AUCTION_LOTS).parquet(table_path(tables_dir, "auction_lots"))


def scan_pages(
    spark: SparkSession, path: str, format: str = "parquet", requests: DataFrame | None = None, **options
) -> DataFrame:
    """Stored result pages from any file format Spark reads, with the declared schema.

    ``requests`` (search_term, page_number) keeps only the pages that answer
    a request; that table (terms times pages) is broadcast when its size
    allows, and joined with a shuffle otherwise. ``options`` go to the reader.
    """
    from pyspark.sql import functions as F

    pages = spark.read.schema(schemas.RESULT_PAGES).format(format).options(**options).load(path)
    if requests is not None:
        wanted = requests.select("search_term", "page_number").distinct()
        if wanted.count() <= REQUEST_BROADCAST_LIMIT:
            wanted = F.broadcast(wanted)
        pages = pages.join(wanted, ["search_term", "page_number"], "left_semi")
    return pages.select(*[f.name for f in schemas.RESULT_PAGES.fields])
