"""Exact duplicates of incoming documents against a growing set of immutable snapshots.

A snapshot holds the distinct texts of one batch by their digests, dealt into buckets,
with a static binary fuse filter for each bucket. An incoming batch groups its own
duplicates first. Each of its distinct digests is then screened by the filters of its
bucket; only those that pass are joined with the snapshots' digests, and only real
matches have their texts compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import fuse_filter
from gavel.llm.text import id_range

# Distinct texts behind one filter, on average.
BUCKET_KEYS = 1 << 14
# Ids sent to every task up to this many, about 16 MB; more are matched by a shuffle.
BROADCAST_IDS = 1_000_000


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and SHA-256 of every whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _build_filter(bucket: pa.Table) -> pa.Table:
    keys = bucket.column("key").to_numpy().view(np.uint64)
    return pa.table({"bucket": bucket.column("bucket").slice(0, 1), "filter": pa.array([fuse_filter.build(keys)])})


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    keys = incoming.column("key").to_numpy().view(np.uint64)
    found = np.zeros(len(keys), dtype=bool)
    for built in filters.column("filter").to_pylist():
        found |= fuse_filter.passes(built, keys)
    return incoming.select(["digest"]).filter(pa.array(found))


class SnapshotStore:
    """Snapshots below a folder that must not exist yet.

    Each row of a snapshot is one distinct text of its batch: digest, keep_id (largest
    id), n, and ``known``, whether an earlier snapshot has the text. ``buckets`` should
    give ``BUCKET_KEYS`` texts each; it stays the same for all snapshots.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self._snapshots = 0

    def _read(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{kind}-{i}" for i in range(self._snapshots)))

    def add(self, digests: DataFrame, texts: DataFrame) -> None:
        """Store a batch of (id, digest). ``texts`` (id, text) must reach all ids stored so far and the batch's."""
        own = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
        key = F.xxhash64("digest")
        own = own.withColumns({"key": key, "bucket": F.pmod(key, F.lit(self.buckets)).cast("int")})
        at = f"{self.folder}/incoming-{self._snapshots}"
        own.write.parquet(at)
        own = self.spark.read.parquet(at)
        if self._snapshots:
            known = self._matches(own, texts).withColumn("known", F.lit(True))
            own = own.join(known, "digest", "left").withColumn("known", F.coalesce("known", F.lit(False)))
        else:
            own = own.withColumn("known", F.lit(False))
        own.write.parquet(f"{self.folder}/texts-{self._snapshots}")
        new = self.spark.read.parquet(f"{self.folder}/texts-{self._snapshots}").where("not known")
        filters = new.select("bucket", "key").groupBy("bucket").applyInArrow(_build_filter, "bucket int, filter binary")
        filters.write.parquet(f"{self.folder}/filters-{self._snapshots}")
        self._snapshots += 1

    def _matches(self, own: DataFrame, texts: DataFrame) -> DataFrame:
        """Digests of the incoming texts that a snapshot holds, byte for byte."""
        screened = (
            own.select("bucket", "key", "digest")
            .groupBy("bucket")
            .cogroup(self._read("filters").groupBy("bucket"))
            .applyInArrow(_screen, "digest binary")
        )
        stored = self._read("texts").where("not known").select("digest", F.col("keep_id").alias("stored_id"))
        matches = screened.join(stored, "digest").join(own.select("digest", "keep_id"), "digest")
        at = f"{self.folder}/matches-{self._snapshots}"
        matches.write.parquet(at)
        matches = self.spark.read.parquet(at)
        sides = matches.select(
            "digest", F.explode(F.array(F.col("stored_id"), F.col("keep_id"))).alias("id")
        ).where("id is not null")
        if sides.count() <= BROADCAST_IDS:
            sides = F.broadcast(sides)
        # An id may stand in several rows; only those with the text in question count.
        found = texts.join(sides, "id").withColumn("text", F.coalesce("text", F.lit("")))
        found = found.where(F.unhex(F.sha2(F.col("text").cast("binary"), 256)) == F.col("digest"))
        differ = found.groupBy("digest").agg((F.min("text") != F.max("text")).alias("differ")).where("differ")
        return matches.select("digest").join(differ, "digest", "left_anti")

    def classes(self) -> DataFrame:
        """Every distinct text once: digest, keep_id (largest id of all snapshots) and group_size."""
        texts = self._read("texts")
        later = texts.where("known").groupBy("digest").agg(F.max("keep_id").alias("later_id"), F.sum("n").alias("more"))
        return (
            texts.where("not known")
            .join(later, "digest", "left")
            .select(
                "digest",
                F.greatest("keep_id", "later_id").alias("keep_id"),
                (F.col("n") + F.coalesce("more", F.lit(0))).alias("group_size"),
            )
        )


def exact_duplicate_groups(
    docs: DataFrame, folder: str, batches: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; a null text equals an empty one. Of equal
    texts the largest id stays. Rows without an id count in their group but never stay,
    and keep_id is null where no equal text has an id; rows that repeat an id with the
    same text stay or go together. The table is fed to a :class:`SnapshotStore` below
    ``folder`` in ``batches`` ranges of ids, oldest first.
    """
    spark = docs.sparkSession
    text_digests(docs, id_col, text_col).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    store = SnapshotStore(spark, f"{folder}/store", digests.count() // BUCKET_KEYS + 1)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    batch = id_range(digests, "id", batches)
    for i in range(batches):
        store.add(digests.where(batch == i), texts)
    return digests.join(store.classes(), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
