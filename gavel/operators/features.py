"""Title features: word presence flags and the numeric feature vector.

Words are chosen as whole tokens but matched as substrings ('mens' is present
in 'womens'). The words come as a list or, straight from a lexicon table, as an array
column (:func:`gavel.operators.lexicon.lexicon_words`); all flags of a listing come
from one pass over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import normalize_title, parse_whole_dollars, price_feature


def _words(terms: Column | Sequence[str]) -> Column:
    return terms if isinstance(terms, Column) else F.array(*map(F.lit, terms)).cast("array<string>")


def presence_flags(title, terms: Column | Sequence[str]) -> Column:
    """array<boolean>: does the title contain each term, in lexicon order.

    A null title contains nothing.
    """
    t = F.coalesce(F.col(title) if isinstance(title, str) else title, F.lit(""))
    return F.transform(_words(terms), lambda term: t.contains(term))


def feature_array(price, title, terms: Column | Sequence[str]) -> Column:
    """array<double>: price rounded to single precision, then one 0/1 per term."""
    flags = F.transform(presence_flags(title, terms), lambda present: present.cast("double"))
    return F.concat(F.array(price_feature(price)), flags)


def term_indicators(clean: DataFrame, terms: Column | Sequence[str]) -> DataFrame:
    """One row per listing and lexicon word: page_id, pos, term, present."""
    pairs = clean.select("page_id", "pos", "ad_title", F.explode(_words(terms)).alias("term"))
    return pairs.select("page_id", "pos", "term", F.col("ad_title").contains(F.col("term")).alias("present"))


def vectorize_titles(clean: DataFrame, terms: Column | Sequence[str]) -> DataFrame:
    """Price and label with one presence flag per lexicon word; the title is dropped."""
    return clean.select(
        "page_id", "pos", "price", "sold_ind", presence_flags("ad_title", terms).alias("indicators")
    )


def feature_column_name(term: str) -> str:
    """The wide-table column of a word; the prefix keeps 'price' from clashing."""
    return f"has_{term}"


def wide_feature_table(clean: DataFrame, terms: Sequence[str]) -> DataFrame:
    """The vectoriser's wide form: price, sold_ind and one boolean column per word."""
    flags = [F.col("ad_title").contains(F.lit(term)).alias(feature_column_name(term)) for term in terms]
    return clean.select("page_id", "pos", "price", "sold_ind", *flags)


def assemble_features(clean: DataFrame, terms: Column | Sequence[str]) -> DataFrame:
    """Training rows: features (price, then flags, as doubles) and a 0/1 label."""
    return clean.select(
        "page_id",
        "pos",
        feature_array("price", "ad_title", terms).alias("features"),
        F.col("sold_ind").cast("double").alias("label"),
    )


def feature_names(lexicon: DataFrame) -> DataFrame:
    """Slot names: 0 is 'price', slot term_index + 1 is 'has_' + term."""
    spark = lexicon.sparkSession
    price = spark.createDataFrame([(0, "price")], "feature_index int, feature string")
    words = lexicon.select(
        (F.col("term_index") + 1).cast("int").alias("feature_index"),
        F.concat(F.lit("has_"), F.col("term")).alias("feature"),
    )
    return price.unionByName(words)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that can be scored, with their price parsed as an integer."""
    price = parse_whole_dollars("price")
    title_ok = F.col("ad_title").isNotNull() & (F.length("ad_title") > 0)
    return requests.where(title_ok & price.isNotNull()).withColumn("price_value", price)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """request_id and the first failing check for every request that cannot be scored."""
    price = parse_whole_dollars("price")
    reason = (
        F.when(F.col("ad_title").isNull() | (F.length("ad_title") == 0), F.lit("missing_title"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(price.isNull(), F.lit("bad_price"))
    )
    return requests.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def scoring_features(requests: DataFrame, terms: Column | Sequence[str], normalize: bool = False) -> DataFrame:
    """Feature arrays for submitted ads from a frozen lexicon.

    By default words are matched against the raw title as typed, so case and
    punctuation matter; ``normalize=True`` normalises the title first, which
    makes requests differing only in case, digits or punctuation score alike.
    """
    valid = valid_requests(requests)
    title = normalize_title("ad_title") if normalize else F.col("ad_title")
    return valid.select("request_id", feature_array(F.col("price_value"), title, terms).alias("features"))
