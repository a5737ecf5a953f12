"""Judging URLs by a list of allowed and blocked hosts and folders.

Each URL has a few keys under which a rule could fit it: every parent domain of its
host with every start of its path as long as some rule's path. A blocked Bloom filter
of the listed keys, small enough to travel inside the plan, passes the keys that may
be listed; an exact join with the rules removes its false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import ascii_lower

# A filter block is four 64-bit words; a key sets one bit in each.
WORDS = 4
KEYS_PER_BLOCK = 20
# Bounds the filter to 1 MB. Longer lists get more false positives, which the join removes.
MAX_BLOCKS = 1 << 15


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    return F.shiftright(F.xxhash64(F.lit("bits"), key), 6 * word).bitwiseAND(F.lit(63)).cast("int")


def _mask(key: Column, word: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), _bit(key, word))


def bloom_filter(keys: DataFrame, key_col: str, blocks: int) -> list[int]:
    """The words of a blocked Bloom filter of the keys, ``WORDS`` for each block."""
    key = F.col(key_col)
    bits = keys.select(
        F.explode(
            F.array(
                *(
                    F.struct((_block(key, blocks) * WORDS + w).alias("word"), _mask(key, w).alias("mask"))
                    for w in range(WORDS)
                )
            )
        ).alias("bit")
    )
    words = [0] * (blocks * WORDS)
    for row in bits.groupBy("bit.word").agg(F.bit_or("bit.mask").alias("mask")).collect():
        words[row["word"]] = row["mask"]
    return words


def may_be_listed(words: list[int], key: Column) -> Column:
    """Whether the filter passes a key; false only for keys that are not in it."""
    stored = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    first = _block(key, len(words) // WORDS) * WORDS
    hit = F.lit(True)
    for w in range(WORDS):
        hit = hit & (F.get(stored, first + w).bitwiseAND(_mask(key, w)) != 0)
    return hit


def judge_urls(
    pages: DataFrame, rules: DataFrame, unlisted: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per row of ``pages``: its id, host, path, rule and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its host
    and all subdomains of it if the URL's path starts with the rule's. The rule with
    the longest text (host and path) wins, between equals the longer host; a rule that
    is listed both ways blocks. ``rule`` is its text, or null and the verdict
    ``unlisted`` where none fits. A URL that is null or has no ``://`` has an empty host
    and path and fits no rule. With no rules everything is unlisted. Other columns are
    ignored, and repeated rows are judged alike.
    """
    rules = (
        rules.select(ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where(F.length("host") > 0)
        .groupBy(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"))
        .agg(F.max("verdict").alias("verdict"))
    )
    # Path lengths are bounded by the length of a URL.
    size = rules.agg(F.count("*"), F.collect_set(F.length("rule") - F.col("host_length"))).first()
    blocks = min(MAX_BLOCKS, 1 << max(0, math.ceil(math.log2(max(1, size[0]) / KEYS_PER_BLOCK))))
    words = bloom_filter(rules, "rule", blocks)

    parts = pages.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, -k, k), "."))
    lengths = F.array(*(F.lit(n) for n in sorted(size[1]))).cast("array<int>")
    starts = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    possible = (
        parts.where(F.length("host") > 0)
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.filter(keys, lambda k: may_be_listed(words, k))).alias("rule"))
    )
    longest = F.struct(F.length("rule"), "host_length")
    listed = (
        possible.join(rules, "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), longest).alias("found"))
        .select(F.concat("host", "path").alias("address"), "found")
    )
    # A host never holds a slash and a path starts with one, so the address names both.
    return (
        parts.withColumn("address", F.concat("host", "path"))
        .join(listed, "address", "left")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.lit(unlisted)).alias("verdict"),
        )
    )
