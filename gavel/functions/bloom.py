"""A Bloom filter of a column's values, small enough to travel inside a plan.

It never misses a value that is in it, and passes few others. So a table with wide rows
can be divided before a shuffle: rows that the filter stops need not take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for each value, and the largest filter (1 MB). More values than fit raise only the share passed in error.
BITS_PER_VALUE = 12
MAX_WORDS = 1 << 17
HASHES = 4


def _bits(value: Column, n_words: int) -> list[tuple[Column, Column]]:
    """The word and the mask of each bit that a value sets."""
    hashes = [F.xxhash64(F.lit(k), value) for k in range(HASHES)]
    one = F.lit(1).cast("long")
    return [
        (F.pmod(F.shiftright(h, 6), F.lit(n_words)).cast("int"), F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int")))
        for h in hashes
    ]


def bloom_filter(values: DataFrame, column: str) -> list[int]:
    """The words of a filter of all values of ``column``, sized by their number."""
    n_words = min(MAX_WORDS, max(1, values.count() * BITS_PER_VALUE // 64))
    bits = F.array(*(F.struct(word.alias("word"), mask.alias("mask")) for word, mask in _bits(F.col(column), n_words)))
    words = [0] * n_words
    for word, mask in values.select(F.explode(bits).alias("b")).groupBy("b.word").agg(F.bit_or("b.mask")).collect():
        words[word] = mask
    return words


def may_hold(words: list[int], value: Column) -> Column:
    """Whether the filter passes a value: true for all values in it."""
    stored = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    passed = F.lit(True)
    for word, mask in _bits(value, len(words)):
        passed = passed & (F.get(stored, word).bitwiseAND(mask) != 0)
    return passed
