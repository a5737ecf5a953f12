"""Removing lines that many documents repeat, with an index that grows batch by batch.

The index is a set of runs of line hashes, sorted and written once. A new batch is
merged with the runs to find the lines that none of them holds, and adds its own run.
When a level holds ``FANOUT`` runs they are merged into one of the next level, so a
line is rewritten once a level and a batch meets few runs, however long the history.

All runs are dealt into the same buckets by hash and sorted within them, so Spark joins
and merges them where they lie: only the lines of the new batch are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import BLANKS, ascii_lower, id_range

FANOUT = 3
# Documents that are worth a batch of their own, about 100 MB of text. Every batch meets the whole index, so
# a large corpus comes in larger batches, not in more than this.
BATCH_DOCS = 50_000
MAX_BATCHES = 12
# A line with more than this share of all (document, line) pairs is matched by a broadcast; there are at most
# 10,000 of them, and no other line can fill a task.
HOT_SHARE = 1e-4
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """A line without the blanks around it, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _hash(key: Column) -> Column:
    """128 bits of a line's key: lines with equal hashes are taken as equal."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2"))


def text_lines(text: Column) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineIndex:
    """Runs of (line hash, n_docs, keeper), which are the partitions of one bucketed table at ``folder``.

    ``n_docs`` counts the documents of the run's batches that hold the line.
    ``keeper`` is set where the line was new to the index: the largest document id
    of the batch that brought it. Spark knows the buckets of catalog tables only, so the
    table stands in the session's catalog until :meth:`close`, which leaves the files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = f"line_index_{uuid.uuid4().hex}"
        self.levels: list[list[int]] = [[]]
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._written = 0

    def close(self) -> None:
        """Take the table out of the catalog; what was read from it lazily can no longer run."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def runs(self) -> list[int]:
        """The numbers of all runs; a line stands in each run that holds it, once."""
        return [run for level in self.levels for run in level]

    def _read(self, *runs: int) -> DataFrame:
        """Runs in one scan. A union of scans would not do: Spark 4.1 may take its parts for aligned when they are not."""
        return self.spark.table(self.table).where(F.col("run").isin(*runs)).select(*_HASH, "n_docs", "keeper")

    def _write(self, level: int, rows: DataFrame) -> None:
        rows = rows.repartition(self.buckets, *_HASH).withColumns({"level": F.lit(level), "run": F.lit(self._written)})
        writer = rows.write.mode("append").partitionBy("level", "run").bucketBy(self.buckets, *_HASH).sortBy(*_HASH)
        writer.option("path", self.folder).saveAsTable(self.table)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self._written)
        self._written += 1

    def news(self, lines: DataFrame) -> DataFrame:
        """The run of a new batch: its lines, with a keeper where no run holds the line."""
        own = lines.groupBy(*_HASH).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        if not self.runs():
            return own
        # Only the run that brought a line has its keeper, so every known line is met once, however many runs hold it.
        known = self._read(*self.runs()).where(F.col("keeper").isNotNull()).select(*_HASH, F.lit(True).alias("_known"))
        own = own.join(known, _HASH, "left")
        return own.withColumn("keeper", F.when(F.col("_known").isNull(), F.col("keeper"))).drop("_known")

    def add(self, lines: DataFrame) -> None:
        """Add a batch with one row of (doc_id, h1, h2) for each line of each document.

        A document must not spread over batches.
        """
        self._write(0, self.news(lines))
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merge(merged))
            level += 1

    def _merge(self, runs: list[int]) -> DataFrame:
        return self._read(*runs).groupBy(*_HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Hash, keeper and number of documents of every line that at least ``min_docs`` documents hold."""
        return self._merge(self.runs()).where(F.col("n_docs") >= min_docs)


def _with_keepers(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line is repeated, with its keeper; lines that very many documents hold fill no task."""
    least = lines.select(F.count("*") * HOT_SHARE).scalar()
    hot = F.broadcast(repeated.where(F.col("n_docs") > least))
    others = lines.join(hot, _HASH, "left_anti").join(repeated.where(F.col("n_docs") <= least), _HASH)
    return lines.join(hot, _HASH).unionByName(others)


def drop_repeated_lines(
    docs: DataFrame, folder: str, min_length: int = 40, min_docs: int = 5, batches: int | None = None
) -> DataFrame:
    """The rows of ``docs`` with ``text`` rid of repeated lines, and ``_n_lines``, ``_n_dropped``.

    Lines are compared without the blanks around them and without regard to the case
    of A-Z. A line of at least ``min_length`` characters that at least ``min_docs``
    documents hold stays only in the document with the largest id among them, where
    all its copies stay. Shorter lines always stay. A null text becomes empty. Rows
    that share a ``doc_id`` count as one document; rows without one neither count nor
    lose lines. The index is built below ``folder``, which must not exist yet, from
    ``batches`` ranges of ids (by default one for ``BATCH_DOCS`` documents, up to ``MAX_BATCHES``), newest
    first, so that the first batch to bring a line keeps it.
    """
    spark = docs.sparkSession
    if batches is None:
        batches = min(MAX_BATCHES, max(1, -(-docs.select("doc_id").count() // BATCH_DOCS)))
    keys = F.transform(text_lines(F.col("text")), line_key)
    hashes = F.transform(F.filter(keys, lambda key: F.length(key) >= min_length), _hash)
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(F.array_distinct(hashes)).alias("line"))
        .select("doc_id", "line.h1", "line.h2", id_range(docs, "doc_id", batches).alias("batch"))
    )
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    schema = "doc_id long, h1 long, h2 long, batch int"
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")
    index = LineIndex(spark, f"{folder}/index")
    try:
        for i in reversed(range(batches)):
            index.add(lines.where(F.col("batch") == i).select("doc_id", *_HASH).distinct())
        index.repeated(min_docs).write.parquet(f"{folder}/repeated")
    finally:
        index.close()
    drops = (
        _with_keepers(lines, spark.read.parquet(f"{folder}/repeated"))
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(*_HASH)).alias("_drops"))
    )
    all_lines = text_lines(F.col("text"))
    keyed = F.transform(all_lines, lambda line: F.struct(line.alias("line"), line_key(line).alias("key")))
    stays = lambda x: (F.length(x["key"]) < min_length) | ~F.array_contains(F.col("_drops"), _hash(x["key"]))
    kept = F.when(F.col("_drops").isNull(), all_lines).otherwise(F.filter(keyed, stays)["line"])
    return (
        docs.join(drops, "doc_id", "left")
        .withColumns({"_kept": kept, "_n_lines": F.size(all_lines).cast("long")})
        .withColumns(
            {"text": F.array_join("_kept", "\n"), "_n_dropped": F.col("_n_lines") - F.size("_kept")}
        )
        .drop("_kept", "_drops")
    )
