"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.tokens import encoder, slices_by_bytes

# Bytes of text encoded together.
BATCH_BYTES = 8 << 20


def count_tokens(
    docs: DataFrame, vocabulary: Broadcast, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``limit``).

    Texts are encoded in batches of about equal size, long ones in pieces cut where
    the vocabulary never merges, and only their lengths leave the tasks. No begin,
    end or other special ids are added; special strings inside a text count as the
    library counts them. A null text counts as empty; other columns are ignored.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary.value)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("n_bytes"), pa.array(enc.count(part.column("text")))],
                    ["id", "n_bytes", "n_tokens"],
                )

    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(lengths, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
