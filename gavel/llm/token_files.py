"""Token-id files: documents in id order, their ids packed into 64-bit words.

A file set is a Parquet folder, so Spark commits it as a whole and any store that
Spark reads can hold it. Each row is a page of consecutive documents:

* ``part``, ``page``: the page's place; parts and pages ascend with the document id
* ``first_id``: ids of the part before this page
* ``doc_ids``, ``n_tokens``: the documents and their numbers of ids
* ``words``, ``block_words``, ``escapes``: the ids, coded by :mod:`gavel.llm.word_packing`
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tokens import encoder, slices_by_bytes
from gavel.llm.word_packing import pack, unpack

# Bytes of text behind one page.
PAGE_BYTES = 8 << 20
_PAGE = "part int, page int, first_id long, n_ids long, doc_ids array<{id}>, n_tokens array<int>, words binary, block_words binary, escapes binary"


def _with_end(ids: np.ndarray, n: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` behind each document, and the new numbers of ids."""
    return np.insert(ids, np.cumsum(n), end_id), n + 1


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Broadcast, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, add ``end_id`` to each, and write them in ascending id order.

    A null text is empty and leaves the end id alone. Rows without an id come first;
    rows that share an id stay next to each other, in no set order. An empty table
    gives an empty file set.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary.value)
        part, page, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows in slices_by_bytes(batch, "text", PAGE_BYTES):
                ids, n = _with_end(*enc.encode(rows.column("text")), end_id)
                words, block_words, escapes = pack(ids)
                row = [part, page, first, len(ids), rows.column("id").to_pylist(), n]
                row += [words.tobytes(), block_words.tobytes(), escapes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                page, first = page + 1, first + len(ids)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    schema = pa.schema(
        [("part", pa.int32()), ("page", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64())]
        + [("doc_ids", pa.list_(arrow_id)), ("n_tokens", pa.list_(pa.int32()))]
        + [(name, pa.binary()) for name in ("words", "block_words", "escapes")]
    )
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(pages, _PAGE.format(id=id_type)).write.parquet(path)


def page_ids(page: dict) -> np.ndarray:
    """All ids of one page, given as a row of the file set."""
    return unpack(
        np.frombuffer(page["words"], np.uint64),
        np.frombuffer(page["block_words"], np.int32),
        np.frombuffer(page["escapes"], np.uint32),
        page["n_ids"],
    )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: one row per document with the place and checksum of its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (unsigned, over the ids as little-endian unsigned 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                page = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                ids = memoryview(page_ids(page).astype("<u4").tobytes())
                n = np.array(page["n_tokens"], dtype=np.int64)
                ends = np.cumsum(n)
                crc = [zlib.crc32(ids[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                doc_ids = batch.column("doc_ids").slice(i, 1).flatten()
                part = np.full(len(n), page["part"], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), doc_ids, pa.array(page["first_id"] + ends - n), pa.array(n), pa.array(crc, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()
    read = stored.mapInArrow(documents, f"part int, doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
    # One row per writing task.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before"))
    placed = read.join(F.broadcast(parts), "part")
    return placed.select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32")
