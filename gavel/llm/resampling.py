"""Sampling the documents that are most like a target collection.

Words fall into hashed buckets. A bucket's gain is the logarithm of its share in the
target over its share in the corpus, both smoothed by one word a bucket; a document's
weight is the mean gain of its words. Random noise of Gumbel's distribution on top makes
the highest scores a weighted sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.ranking import rank_highest
from gavel.llm.text import bound_batches
from gavel.llm.tokens import slices_by_bytes
from gavel.llm.words import PLAIN, find_words

BUCKETS = 10_000
BATCH_BYTES = 4 << 20


def _text_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word of all texts, and where each text's words start."""
    words = find_words(texts, PLAIN, lower=True)
    distinct, place = words.distinct()
    bucket = np.fromiter((crc32(w) % BUCKETS for w in distinct.to_pylist()), np.int64, len(distinct))
    return bucket[place], words.first


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket; a row a task and bucket crosses the network."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for rows in slices_by_bytes(batch, text_col, BATCH_BYTES):
                total += np.bincount(_text_buckets(rows.column(0))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of every bucket's smoothed share in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def noise(seed: int, doc_id: int) -> int:
    """Thousandths of a Gumbel variable that depends on the seed and the id only."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def sample_like_target(
    docs: DataFrame,
    target: DataFrame,
    folder: str,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Every document's id, n_features, weight, score and rank; those with a rank are drawn.

    ``percent`` of the documents with ``min_words`` words or more are drawn, those with the
    highest scores, ties to the smaller id. A document without words, a null or empty text
    has weight 0. Rows without an id are never drawn and have no score; rows that share one
    share its noise and are drawn on their own. Intermediate tables are written below
    ``folder``, which must not exist yet.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "text", BATCH_BYTES):
                bucket, first = _text_buckets(rows.column("text"))
                size = np.diff(first)
                total = np.append(0, np.cumsum(gains[bucket]))
                weight = (total[first[1:]] - total[first[:-1]]) // np.maximum(size, 1)
                ids = rows.column("id")
                scores = [None if i is None else w + noise(seed, i) for i, w in zip(ids.to_pylist(), weight.tolist())]
                columns = [ids, pa.array(size, pa.int64()), pa.array(weight), pa.array(scores, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_features", "weight", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    result = f"`{id_col}` long, n_features long, weight long, score long"
    texts.mapInArrow(score, result).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    eligible = (F.col("n_features") >= min_words) & F.col(id_col).isNotNull()
    count = scored.where(eligible).count() * percent // 100
    ranked = rank_highest(scored.where(eligible), count, f"{folder}/ranking", "score", id_col)
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
