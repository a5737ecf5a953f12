"""Cleaning parsed listings: normalised titles, integers, the sold label, dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import digits_to_long, normalize_title
from gavel.operators.ordering import rank_within


def normalize_titles(listings: DataFrame) -> DataFrame:
    """Replace ad_title by its normalised form (lower case, only a-z and space)."""
    return listings.withColumn("ad_title", normalize_title("ad_title"))


def cast_listing_numbers(listings: DataFrame) -> DataFrame:
    """Read bid count and price as 64-bit integers; leading zeros are allowed.

    A value beyond the 64-bit range fails the job and names the page.
    """
    key = F.concat(F.lit("page_id="), F.col("page_id").cast("string"), F.lit(" pos="), F.col("pos").cast("string"))
    return listings.withColumn("n_bids", digits_to_long("n_bids", "bid count", key)).withColumn(
        "price", digits_to_long("price", "price", key)
    )


def label_sold(listings: DataFrame) -> DataFrame:
    """sold_ind: the listing received at least one bid. Expects integer n_bids."""
    return listings.withColumn("sold_ind", F.col("n_bids") != 0)


def dedup_listings(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one listing per (normalised title, bid count, price).

    The kept row is the one with the smallest (page_id, pos); its search_term
    comes with it. ``within`` restricts the grouping, e.g. to one search term.
    The minimum of a struct aggregates partially before the shuffle, so a group
    that repeats across many fetches costs one row per task, not one per copy.
    Expects normalised, cast and labelled listings.
    """
    group = [*within, "ad_title", "n_bids", "price"]
    kept = listings.groupBy(*group).agg(F.min(F.struct("page_id", "pos", "search_term")).alias("k"))
    return kept.select(
        F.col("k.page_id").alias("page_id"),
        F.col("k.pos").alias("pos"),
        F.col("k.search_term").alias("search_term"),
        "ad_title",
        "n_bids",
        "price",
        (F.col("n_bids") != 0).alias("sold_ind"),
    )


def clean_listings(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Normalise, convert, label and deduplicate, then drop the bid count.

    The bid count defines the label, so it never leaves this step. Rows equal
    in every column but the key can remain (same title and price, different
    non-zero bid counts).
    """
    prepared = label_sold(cast_listing_numbers(normalize_titles(listings)))
    return dedup_listings(prepared, within).select("page_id", "pos", "search_term", "ad_title", "price", "sold_ind")


def number_listings(clean: DataFrame) -> DataFrame:
    """row_id: 0-based position of each listing in (page_id, pos) order."""
    return rank_within(clean, [], ["page_id", "pos"], rank_col="row_id")
