"""Upserting listings by key without a table format that supports MERGE.

The merge is one full outer join on the key: keys present in the batch take
the batch's row, other keys keep the existing row, nothing is deleted. A stored
table is cut into parts by its first key column, and a merge writes only the parts
that the batch touches, next to their earlier versions. It is a pure function of
its inputs, so running it again with the same batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.model import BundleNotFound, latest_table, save_table_version

LISTING_KEY = ("page_id", "pos")


def merge_listings(existing: DataFrame, batch: DataFrame, key: Sequence[str] = LISTING_KEY) -> DataFrame:
    """The existing table with the batch upserted by ``key``; no key appears twice.

    Repeated copies inside the batch collapse first (they are equal rows).
    """
    key = list(key)
    columns = existing.columns
    incoming = batch.select(*columns).dropDuplicates(key).withColumn("_in_batch", F.lit(True))
    e = existing.alias("e")
    b = incoming.alias("b")
    joined = e.join(b, [F.col(f"e.{k}") == F.col(f"b.{k}") for k in key], "full_outer")
    from_batch = F.col("b._in_batch").isNotNull()
    return joined.select(
        *[F.when(from_batch, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in columns]
    )


class PartedTable:
    """A stored table in ``n_parts`` parts by a hash of its first key column.

    Every merge writes new versions of the parts it touches and commits a list of the
    present version of each part; readers follow the newest list. Earlier versions stay.
    One task writes a part, so a large table needs many: the number belongs to the table
    and must not change.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], n_parts: int = 64):
        self.spark, self.path, self.schema, self.key, self.n_parts = spark, path, schema, list(key), n_parts

    def versions(self) -> dict[int, str]:
        """The folder that holds the present rows of each part."""
        try:
            return {r["part"]: r["folder"] for r in latest_table(self.spark, f"{self.path}/versions").collect()}
        except BundleNotFound:
            return {}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self._rows(sorted(self.versions().values()))

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch's rows by key."""
        part = F.pmod(F.xxhash64(self.key[0]), F.lit(self.n_parts)).cast("int")
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        batch.select(*self.schema.names).write.parquet(f"{folder}/batch")
        incoming = self.spark.read.schema(self.schema).parquet(f"{folder}/batch")
        versions = self.versions()
        touched = [r[0] for r in incoming.select(part).distinct().collect()]
        existing = self._rows([versions[p] for p in touched if p in versions])
        merged = merge_listings(existing, incoming, self.key).withColumn("part", part)
        merged.repartition("part").write.partitionBy("part").parquet(f"{folder}/merged")
        versions |= {p: f"{folder}/merged/part={p}" for p in touched}
        present = self.spark.createDataFrame(sorted(versions.items()), "part int, folder string")
        save_table_version(present, f"{self.path}/versions")
