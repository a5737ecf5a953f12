"""Expressions that several document operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The ASCII white space that separates words and surrounds lines: space, tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


# The bound on the bytes of a batch for a Python worker: the setting, Spark's default, and what texts need.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH = "67108864b"
TEXT_BATCH = "4194304b"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's bound on batches for Python workers, unless it has one of its own.

    Spark and the worker each hold several copies of a batch, so texts in batches of the
    default size take hundreds of MB a core.
    """
    if spark.conf.get(BATCH_SETTING) == DEFAULT_BATCH:
        spark.conf.set(BATCH_SETTING, TEXT_BATCH)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def id_range(rows: DataFrame, id_col: str, ranges: int) -> Column:
    """The number (from 0) of a row's id range, where ``ranges`` ranges of ascending ids hold about as many rows each.

    Rows without an id fall in range 0.
    """
    if ranges < 2:
        return F.lit(0)
    at = F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 10 * max(100, ranges))
    edges = F.array(*map(F.lit, rows.agg(at).first()[0] or [])).cast("array<long>")
    return F.when(F.col(id_col).isNull(), 0).otherwise(F.size(F.filter(edges, lambda edge: edge < F.col(id_col))))
