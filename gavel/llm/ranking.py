"""Exact ranks of a large table by parallel sorting with regular sampling.

Every partition sorts its rows into a run. Rows at regular distances in the runs are the
sample, and rows at regular distances in the sorted sample split the order into segments.
Each segment is merged on its own, and the sizes of the segments before it give the rank
of its first row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that all runs together give to the sample, about; more makes segments more even in size.
SAMPLED_ROWS = 100_000
# A run's rows are numbered from a multiple of this.
_RUN = 1 << 33


def _splitters(runs: DataFrame, n_rows: int, score: str, id_col: str) -> list[tuple[int, int]]:
    """(-score, id) of the last row of every segment but the last; as many segments as runs."""
    n_runs = runs.select(F.countDistinct(F.shiftright("_at", 33))).first()[0]
    step = max(1, n_rows // SAMPLED_ROWS)
    place, run = F.col("_at") % _RUN, F.shiftright("_at", 33)
    # Runs start their samples at different places, so that short runs are sampled fairly.
    sampled = runs.where((place + F.pmod(F.xxhash64(run), F.lit(step))) % step == 0)
    sample = sorted((-r[0], r[1]) for r in sampled.select(score, id_col).toLocalIterator())
    return sorted({sample[len(sample) * k // n_runs] for k in range(1, n_runs)}) if sample else []


def rank_highest(rows: DataFrame, count: int, folder: str, score: str, id_col: str, rank_col: str = "rank") -> DataFrame:
    """The rows with ``rank_col``: 1 for the highest ``score``, null beyond rank ``count``.

    ``score`` and ``id_col`` are integers without nulls. Of equal scores the smaller id
    comes first; rows equal in both take neighbouring ranks in any order. Segments beyond
    the last rank needed are not merged. Sorted runs are written to ``folder``, which must
    not exist yet.
    """
    spark = rows.sparkSession
    ordered = rows.sortWithinPartitions(F.desc(score), id_col)
    ordered.withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    splitters = _splitters(runs, runs.count(), score, id_col)
    columns = [c for c in runs.columns if c != "_at"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip((-batch.column(score).to_numpy()).tolist(), batch.column(id_col).to_pylist())
            segment = np.fromiter((bisect_right(splitters, key) for key in keys), np.int32, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "_segment"])

    segments = runs.select(columns).mapInArrow(cut, runs.select(columns).schema.add("_segment", "integer"))
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for r in segments.groupBy("_segment").count().collect():
        sizes[r["_segment"]] = r["count"]
    before = np.cumsum(sizes) - sizes
    needed = int(np.searchsorted(before, count))
    offsets = spark.createDataFrame(list(enumerate(before.tolist())), "_segment int, _before long")
    in_order = Window.partitionBy("_segment").orderBy(F.desc(score), id_col)
    merged = segments.where(F.col("_segment") < needed).withColumn("_place", F.row_number().over(in_order))
    rank = F.col("_before") + F.col("_place")
    ranked = merged.join(F.broadcast(offsets), "_segment").withColumn(rank_col, F.when(rank <= count, rank))
    others = segments.where(F.col("_segment") >= needed).withColumn(rank_col, F.lit(None).cast("long"))
    return ranked.select(*columns, rank_col).unionByName(others.select(*columns, rank_col))
