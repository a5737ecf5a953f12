"""Packing documents into training sequences without reordering them.

The ids of consecutive documents form one stream. Windows of at most ``length`` ids
are cut from it at document ends and at sentence ends; only a sentence longer than a
whole window is cut inside. A dynamic program picks the cuts with the least padding plus
penalties for truncated documents: the best cost up to a cut is the least of (cost up to
an earlier cut within reach + its position), kept in a monotone queue, so the work is
linear in the number of possible cuts. Windows of some shorter lengths need no padding
and are tried as well.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.tokens import PieceEncoder, encoder, slices_by_bytes

# Bytes of text whose windows are chosen together; only the last one may stay short.
STRETCH_BYTES = 8 << 20
# Penalties, in ids of padding, for ending a window inside a document.
SENTENCE_CUT = 2
WORD_CUT = 8
# A sentence longer than a window may be cut at every multiple of this.
STEP = 16
# The shortest window that is left as it is because its length is a power of two.
SHORTEST_WHOLE = 64


def _whole_windows(positions: np.ndarray, lengths: Sequence[int]) -> dict[int, list[int]]:
    """For each cut (by number), the earlier cuts that lie one of ``lengths`` before it."""
    number = np.full(int(positions[-1]) + 1, -1, dtype=np.int64)
    number[positions] = np.arange(len(positions))
    found: dict[int, list[int]] = {}
    for size in lengths:
        later = np.flatnonzero(positions >= size)
        earlier = number[positions[later] - size]
        for j, i in zip(later[earlier >= 0].tolist(), earlier[earlier >= 0].tolist()):
            found.setdefault(j, []).append(i)
    return found


def choose_windows(cuts: np.ndarray, penalty: np.ndarray, length: int, whole: Sequence[int] = ()) -> np.ndarray:
    """Ends of the windows with the least padding plus penalties.

    ``cuts`` ascends to the end of the stream, with gaps of at most ``length``;
    ``penalty`` is the price of ending a window at each cut. Windows are padded to
    ``length``, but for those of the lengths in ``whole``.
    """
    unpadded = _whole_windows(np.append(0, cuts), whole)
    positions = [0, *cuts.tolist()]
    prices = [0, *penalty.tolist()]
    came_from = [0] * len(positions)
    costs = [0] * len(positions)
    reach: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, cut), ascending in both
    for j in range(1, len(positions)):
        at = positions[j]
        while positions[reach[0][1]] < at - length:
            reach.popleft()
        key, came_from[j] = reach[0]
        key += length + prices[j]  # the cost up to this cut, plus its position
        for i in unpadded.get(j, ()):
            if costs[i] + prices[j] + at < key:
                key, came_from[j] = costs[i] + prices[j] + at, i
        costs[j] = key - at
        while reach and reach[-1][0] >= key:
            reach.pop()
        reach.append((key, j))
    ends, j = [], len(positions) - 1
    while j:
        ends.append(positions[j])
        j = came_from[j]
    return np.array(ends[::-1], dtype=np.int64)


def _sentence_ends(enc: PieceEncoder) -> np.ndarray:
    """For each id, whether its token closes a sentence or a line."""
    vocabulary = enc.tokenizer.get_vocab(with_added_tokens=True)
    closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    closes[[i for token, i in vocabulary.items() if token[-1] in ".!?Ċ"]] = True  # U+010A: the line feed
    return closes


def _possible_cuts(
    ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the penalty of each cut."""
    price = np.full(len(ids) + 1, -1, dtype=np.int64)
    price[np.flatnonzero(closes[ids]) + 1] = SENTENCE_CUT
    price[doc_ends] = 0
    natural = np.concatenate([[0], np.flatnonzero(price >= 0)])
    gaps = np.diff(natural)
    steps = np.where(gaps > length, (gaps - 1) // STEP, 0)
    long = np.flatnonzero(steps)
    if len(long):
        n = steps[long]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
        inner = np.repeat(natural[long], n) + k * STEP
        price[inner] = WORD_CUT
    cuts = np.flatnonzero(price >= 0)
    cuts = cuts[cuts > 0]
    return cuts, price[cuts]


def pack_documents(
    docs: DataFrame,
    vocabulary: Broadcast,
    end_id: int,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` ids.

    Returns the id column, start (the document's ids before the piece), length,
    ids_crc32 (unsigned, over little-endian unsigned 32-bit ids), doc_tokens (with
    ``end_id``), sequence_id and offset (the piece's place in its sequence).
    Sequences are meant to be padded to ``length``, but for those with a power of two of ids.
    Documents keep their stored order and every id lies in exactly one piece. A null
    or empty text is its end id alone; rows that repeat an id are packed one by one;
    other columns are ignored.
    """

    whole = [1 << k for k in range(length.bit_length()) if SHORTEST_WHOLE <= 1 << k < length]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary.value)
        closes = _sentence_ends(enc)
        closes = np.append(closes, np.zeros(max(0, end_id + 1 - len(closes)), dtype=bool))
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in slices_by_bytes(batch, "text", STRETCH_BYTES):
                ids, n = enc.encode(rows.column("text"))
                ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                doc_ends = np.cumsum(n)
                windows = choose_windows(*_possible_cuts(ids, doc_ends, closes, length), length, whole)
                ends = np.union1d(doc_ends, windows)
                starts = np.concatenate([[0], ends[:-1]])
                doc = np.searchsorted(doc_ends, starts, side="right")
                window = np.searchsorted(windows, starts, side="right")
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [
                    rows.column("id").take(pa.array(doc)),
                    pa.array(starts - (doc_ends - n)[doc]),
                    pa.array(ends - starts),
                    pa.array(crc, pa.int64()),
                    pa.array(n[doc]),
                    pa.array(sequence + window),
                    pa.array(starts - np.concatenate([[0], windows])[window]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
                sequence += len(windows)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    packed = texts.mapInArrow(pieces, f"id {id_type}, " + ", ".join(f"{c} long" for c in names[1:]))
    return packed.withColumnRenamed("id", id_col)
