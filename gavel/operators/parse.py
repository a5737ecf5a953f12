"""Turning stored result pages into listings.

A page holds three independent lists: titles, bid counts and prices. The i-th
entries of the three lists form the i-th listing, which is only meaningful when
the lists have equal length ("aligned"). Everything here is a narrow,
per-page projection; the only shuffle is the removal of repeated fetch copies,
which runs on the small parsed rows, never on the page markup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import (
    extract_bids,
    extract_lots,
    extract_prices,
    extract_sections,
    extract_titles,
    whole_bids,
    whole_prices,
)

PAGE_KEY = ["page_id", "search_term", "page_number", "fetched_at"]


def with_fields(pages: DataFrame) -> DataFrame:
    """Attach the three match lists, their counts and the alignment flag.

    Counts are null for a page without markup, and such a page is not aligned.
    A page without any match is aligned (and yields no listing).
    """
    html = F.col("html")
    return (
        pages.withColumn("has_html", html.isNotNull())
        .withColumn("titles", extract_titles(html))
        .withColumn("bids", extract_bids(html))
        .withColumn("prices", extract_prices(html))
        .withColumn("n_titles", F.when(html.isNotNull(), F.size("titles")))
        .withColumn("n_bids", F.when(html.isNotNull(), F.size("bids")))
        .withColumn("n_prices", F.when(html.isNotNull(), F.size("prices")))
        .withColumn(
            "aligned",
            F.coalesce(
                (F.col("n_titles") == F.col("n_bids")) & (F.col("n_bids") == F.col("n_prices")),
                F.lit(False),
            ),
        )
    )


def check_alignment(pages: DataFrame, dedup_copies: bool = True) -> DataFrame:
    """One row per page_id: the three match counts and whether they line up.

    Repeated fetch copies of a page are equal, so they are collapsed after the
    counts are taken, shuffling a few numbers per page instead of its markup.
    Pass ``dedup_copies=False`` for pages already free of copies.
    """
    counted = with_fields(pages).select(
        "page_id", "search_term", "page_number", "n_titles", "n_bids", "n_prices", "aligned"
    )
    return counted.dropDuplicates(["page_id"]) if dedup_copies else counted


def _extract_rows(pages: DataFrame, field, name: str, dedup_copies: bool) -> DataFrame:
    exploded = pages.where(F.col("html").isNotNull()).select(
        "page_id", F.posexplode(field(F.col("html"))).alias("pos", name)
    )
    return exploded.dropDuplicates(["page_id", "pos"]) if dedup_copies else exploded


def extracted_titles(pages: DataFrame, dedup_copies: bool = True) -> DataFrame:
    """Every title match of every page: page_id, pos, ad_title."""
    return _extract_rows(pages, extract_titles, "ad_title", dedup_copies)


def extracted_bids(pages: DataFrame, dedup_copies: bool = True) -> DataFrame:
    """Every bid-count match of every page: page_id, pos, n_bids."""
    return _extract_rows(pages, extract_bids, "n_bids", dedup_copies)


def extracted_prices(pages: DataFrame, dedup_copies: bool = True) -> DataFrame:
    """Every price match of every page: page_id, pos, price."""
    return _extract_rows(pages, extract_prices, "price", dedup_copies)


def _zip_fields() -> F.Column:
    return F.arrays_zip(F.col("titles").alias("t"), F.col("bids").alias("b"), F.col("prices").alias("p"))


def parse_listings(pages: DataFrame, on_mismatch: str = "error", dedup_copies: bool = True) -> DataFrame:
    """Pair the i-th title, bid count and price of each page into one listing.

    By default (``on_mismatch='error'``) the job fails on the first misaligned
    or unreadable page and names it; the check sits inside the generator's
    argument so that column pruning cannot drop it. ``'skip'`` sets such pages
    aside instead (see :func:`quarantined_pages`).

    With ``dedup_copies`` repeated fetch copies of a page give their listings
    once. Callers that group listings anyway (cleaning) can skip it: copies
    are equal in every column and disappear in their grouping.
    """
    fields = with_fields(pages)
    if on_mismatch == "error":
        zipped = F.when(F.col("aligned"), _zip_fields()).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("result page does not line up: page_id="),
                    F.col("page_id").cast("string"),
                    F.lit(" titles="),
                    F.coalesce(F.col("n_titles").cast("string"), F.lit("null")),
                    F.lit(" bids="),
                    F.coalesce(F.col("n_bids").cast("string"), F.lit("null")),
                    F.lit(" prices="),
                    F.coalesce(F.col("n_prices").cast("string"), F.lit("null")),
                )
            )
        )
    elif on_mismatch == "skip":
        # No filter: a predicate on the match counts would be pushed below the
        # projection and run every regular expression again. A misaligned page
        # hands the generator a null, which yields no rows.
        zipped = F.when(F.col("aligned"), _zip_fields())
    else:
        raise ValueError("on_mismatch must be 'skip' or 'error'")
    listings = fields.select(*PAGE_KEY, F.posexplode(zipped).alias("pos", "f")).select(
        *PAGE_KEY,
        F.col("pos").cast("int").alias("pos"),
        F.col("f.t").alias("ad_title"),
        F.col("f.b").alias("n_bids"),
        F.col("f.p").alias("price"),
    )
    if dedup_copies:
        listings = listings.dropDuplicates(["page_id", "pos"])
    return listings


def page_fields(pages: DataFrame) -> DataFrame:
    """Match lists and counts per stored row, without the markup itself.

    Persist this when several outputs come from one parse: the regular
    expressions then run over every page once.
    """
    return with_fields(pages).drop("html")


def listings_from_fields(fields: DataFrame) -> DataFrame:
    """Listings of the aligned pages of a :func:`page_fields` table (copies not removed)."""
    return (
        fields.select(*PAGE_KEY, F.posexplode(F.when(F.col("aligned"), _zip_fields())).alias("pos", "f"))
        .select(
            *PAGE_KEY,
            F.col("pos").cast("int").alias("pos"),
            F.col("f.t").alias("ad_title"),
            F.col("f.b").alias("n_bids"),
            F.col("f.p").alias("price"),
        )
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages set aside by parsing: no markup, or fields that do not line up."""
    return quarantine_from_fields(with_fields(pages))


def quarantine_from_fields(fields: DataFrame) -> DataFrame:
    """The quarantine rows of a :func:`with_fields` or :func:`page_fields` table."""
    return (
        fields.where(~F.col("aligned"))
        .select(
            "page_id",
            "search_term",
            "page_number",
            "fetched_at",
            "n_titles",
            "n_bids",
            "n_prices",
            F.when(~F.col("has_html"), F.lit("null_html")).otherwise(F.lit("misaligned")).alias("reason"),
        )
        .dropDuplicates(["page_id"])
    )


def union_listings(*batches: DataFrame) -> DataFrame:
    """Append listing batches, keeping repeats; the key columns carry the order."""
    if not batches:
        raise ValueError("no listing batches given")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch)
    return out


def page_sections(pages: DataFrame) -> DataFrame:
    """Every title of every misaligned page with the bid counts and prices of its own section.

    A section runs from the end of a title to the next title or the end of the page.
    Columns: the page's key, pos, ad_title, bids and prices (as matched).
    """
    misaligned = F.when(~F.col("aligned"), F.arrays_zip(F.col("titles").alias("t"), extract_sections("html").alias("s")))
    sections = with_fields(pages).select(*PAGE_KEY, F.posexplode(misaligned).alias("pos", "f"))
    fields = {"bids": extract_bids(F.col("f.s")), "prices": extract_prices(F.col("f.s"))}
    found = sections.select(*PAGE_KEY, F.col("pos").cast("int"), F.col("f.t").alias("ad_title"), *(v.alias(k) for k, v in fields.items()))
    return found.dropDuplicates(["page_id", "pos"])


def _is_listing() -> F.Column:
    return (F.size("bids") == 1) & (F.size("prices") == 1)


def recovered_listings(sections: DataFrame) -> DataFrame:
    """The sections with exactly one bid count and one price, as listings."""
    one = [F.get(values, F.lit(0)).alias(name) for name, values in (("n_bids", "bids"), ("price", "prices"))]
    return sections.where(_is_listing()).select(*PAGE_KEY, "pos", "ad_title", *one)


def rejected_sections(sections: DataFrame) -> DataFrame:
    """The other sections (fixed-price offers, banners, unclear bid counts), with how many of each they hold."""
    counts = [F.size("bids").alias("n_bids"), F.size("prices").alias("n_prices")]
    return sections.where(~_is_listing()).select(*PAGE_KEY, "pos", "ad_title", *counts)


def whole_listings(pages: DataFrame) -> DataFrame:
    """Listings of aligned pages with whole integer bid counts and prices, and the auction's lot_id.

    ``1,250.00`` counts 1250 here. ``lot_id`` is the number in the first auction link of
    the listing's section, null without one. Copies of a page give their listings again.
    """
    fields = F.arrays_zip(
        F.col("titles").alias("t"),
        whole_bids("html").alias("b"),
        whole_prices("html").alias("p"),
        extract_lots("html").alias("l"),
    )
    listings = with_fields(pages).select(*PAGE_KEY, F.posexplode(F.when(F.col("aligned"), fields)).alias("pos", "f"))
    return listings.select(
        *PAGE_KEY,
        F.col("pos").cast("int"),
        F.col("f.t").alias("ad_title"),
        F.col("f.b").alias("n_bids"),
        F.col("f.p").alias("price"),
        F.col("f.l").try_cast("long").alias("lot_id"),
    )
