"""Declared schemas of the stored tables and of the tables the jobs write.

Nothing is inferred: every read names its schema, so a stray file or a type
drift fails loudly instead of silently widening a column.
"""

from pyspark.sql import types as T

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

WATCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("n_pages", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("ad_title", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

AUCTION_LOTS = T.StructType([T.StructField("lot_id", T.LongType()), T.StructField("asking_price", T.LongType())])

# One parsed listing: the pos-th title, bid count and price of an aligned page.
LISTINGS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ad_title", T.StringType()),
        T.StructField("n_bids", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

# A cleaned listing: normalised title, integer price and the sold label.
CLEAN_LISTINGS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("ad_title", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("sold_ind", T.BooleanType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_LISTINGS.fields]
