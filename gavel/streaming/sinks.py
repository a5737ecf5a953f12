"""A micro-batch sink that is safe to replay: one committed write per batch.

Structured Streaming may run a micro-batch again after a failure (its output
was written, but the checkpoint did not record it). Each batch is therefore
written into a folder of its own, and a small marker file commits it; a
replayed batch finds its marker and writes nothing. Readers see committed
batches only. Tables whose newer rows replace older ones are compacted now and then
into a snapshot, and readers take the newest snapshot and the batches after it.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.model import BundleNotFound, latest_table, save_table_version

_COMMITS = "_commits"
# The committed-batch list is broadcast to readers up to this many batches.
MARKER_BROADCAST_LIMIT = 1_000_000


class CommitLogTable:
    """An append-only table made of committed micro-batch outputs."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch_id long, attempt string").json(f"{self.path}/{_COMMITS}/*")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        """Whether a micro-batch has its marker; looks at no other batch's."""
        try:
            self.spark.read.schema("batch_id long").json(f"{self.path}/{_COMMITS}/{batch_id:020d}-*")
            return True
        except AnalysisException:
            return False

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch unless it is already committed. Returns True if written."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex[:12]
        df.select(*[f.name for f in self.schema.fields]).write.parquet(self._data_path(batch_id, attempt))
        marker = self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        marker.coalesce(1).write.json(f"{self.path}/{_COMMITS}/{batch_id:020d}-{attempt}")
        return True

    def compact(self, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Store what ``merge`` makes of all rows up to a committed batch as the newest snapshot.

        Doing it again after a crash stores the same rows again, which changes nothing.
        """
        merged = merge(self.read().where(F.col("_batch") <= batch_id)).select(*self.schema.names)
        save_table_version(merged.withColumn("_batch", F.lit(batch_id).cast("long")), f"{self.path}/_snapshots")

    def _snapshot(self) -> tuple[DataFrame, int]:
        """The newest snapshot and the last batch in it; no rows and -1 before the first."""
        try:
            rows = latest_table(self.spark, f"{self.path}/_snapshots")
            last = rows.agg(F.max("_batch")).first()[0]
            return rows, -1 if last is None else last
        except BundleNotFound:
            return self.spark.createDataFrame([], self.schema).withColumn("_batch", F.lit(0).cast("long")), -1

    def _data_path(self, batch_id: int, attempt: str) -> str:
        return f"{self.path}/data/batch={batch_id:020d}-{attempt}"

    def read(self) -> DataFrame:
        """Rows of the newest snapshot and all later batches, with their batch id in ``_batch``.

        All batch folders are read in one scan; the small marker table picks
        the committed attempt of each batch (the first, should a crash have
        committed one twice).
        """
        earlier, last = self._snapshot()
        markers = self._markers()
        if markers is None:
            return earlier
        chosen = markers.where(F.col("batch_id") > last).groupBy("batch_id").agg(F.min("attempt").alias("attempt")).select(
            F.col("batch_id").alias("_batch"),
            F.concat(F.lpad(F.col("batch_id").cast("string"), 20, "0"), F.lit("-"), F.col("attempt")).alias("batch"),
        )
        n_batches = chosen.count()
        if n_batches == 0:
            return earlier
        if n_batches <= MARKER_BROADCAST_LIMIT:
            chosen = F.broadcast(chosen)
        schema = T.StructType(self.schema.fields + [T.StructField("batch", T.StringType())])
        data = self.spark.read.schema(schema).parquet(f"{self.path}/data").where(F.col("batch") >= f"{last + 1:020d}")
        later = data.join(chosen, "batch").drop("batch")
        return later if last < 0 else earlier.unionByName(later)
