"""Order-dependent numbering and running totals without a one-task window.

``Window.orderBy`` without a partition key, or partitioned by a key with few
values (a label, a fold), sends every row of a group through a single task.
Here rows are instead range-partitioned on (group, order) so every task holds
a contiguous slice, each task numbers its slice locally, and a table with one
row per (task, group) - at most partitions + groups rows - supplies the
offsets. The sorted slices are checkpointed first so that partition ids and
local positions stay fixed if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import ensure_checkpoint_dir

_PART = "_slice"
_SEQ = "_seq"
_N = "_slice_rows"
_FIRST = "_slice_first"
_OFFSET = "_slice_offset"

# Chunk tables larger than this are joined back with a shuffle instead of a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sorted_slices(df: DataFrame, group: Sequence[str], order: Sequence) -> DataFrame:
    keys = [F.col(g) for g in group] + [_as_col(o) for o in order]
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    ensure_checkpoint_dir(df.sparkSession)
    return ranged.checkpoint(eager=True)


def _join_small(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    n = small.count()
    if n <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on)


def _slice_table(slices: DataFrame, group: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(_N), F.min(_SEQ).alias(_FIRST)]
    aggs += [F.sum(v).alias(f"_slice_{k}") for k, v in sums.items()]
    chunks = slices.groupBy(_PART, *group).agg(*aggs)
    by_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    chunks = chunks.withColumn("_group_rows", F.sum(_N).over(by_group))
    for k in sums:
        chunks = chunks.withColumn(f"_offset_{k}", F.coalesce(F.sum(f"_slice_{k}").over(before), F.lit(0)))
        chunks = chunks.withColumn(f"_group_{k}", F.sum(f"_slice_{k}").over(by_group))
    return chunks


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group, in ``order``.

    ``order`` must be a total order within a group (ties are broken by slice
    position). ``group`` columns must not be null. ``size_col`` optionally
    receives the number of rows of the group.
    """
    group = list(group)
    slices = _sorted_slices(df, group, order)
    chunks = _slice_table(slices, group, {}).select(_PART, *group, _FIRST, _OFFSET, "_group_rows")
    out = _join_small(slices, chunks, [_PART, *group])
    out = out.withColumn(rank_col, F.col(_OFFSET) + F.col(_SEQ) - F.col(_FIRST))
    if size_col:
        out = out.withColumn(size_col, F.col("_group_rows"))
    return out.drop(_PART, _SEQ, _FIRST, _OFFSET, "_group_rows")


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    values: dict[str, Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Inclusive running sums of ``values`` within each group, in ``order``.

    Adds ``rank_col`` (0-based position), ``cum_<name>`` for every value and
    ``total_<name>`` with the group's full sum. The running sum inside one
    slice is a window over that slice alone, so no task sees more than one
    range partition's rows.
    """
    group = list(group)
    staged = df
    for k, v in values.items():
        staged = staged.withColumn(f"_v_{k}", v)
    slices = _sorted_slices(staged, group, order)
    chunks = _slice_table(slices, group, {k: F.col(f"_v_{k}") for k in values})
    keep = [_PART, *group, _FIRST, _OFFSET]
    keep += [f"_offset_{k}" for k in values] + [f"_group_{k}" for k in values]
    out = _join_small(slices, chunks.select(*keep), [_PART, *group])
    in_slice = (
        Window.partitionBy(_PART, *group).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = out.withColumn(rank_col, F.col(_OFFSET) + F.col(_SEQ) - F.col(_FIRST))
    for k in values:
        out = out.withColumn(f"cum_{k}", F.col(f"_offset_{k}") + F.sum(f"_v_{k}").over(in_slice))
        out = out.withColumn(f"total_{k}", F.col(f"_group_{k}"))
    drop = [_PART, _SEQ, _FIRST, _OFFSET] + [c for k in values for c in (f"_v_{k}", f"_offset_{k}", f"_group_{k}")]
    return out.drop(*drop)
