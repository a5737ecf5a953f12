"""Stretches of text that repeat themselves at a fixed distance, word by word.

Every completed block of words whose length is a power of two gets a catcher, which
watches the words that follow at one to two block lengths. Where they name the same words
as the block, the two places are compared in both directions for as long as they agree.
That shows a square (a stretch and its repetition), and squares with the same period that
touch are one run. The catchers of all texts of a batch advance together, by array
operations over one power of two after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.llm.shingles import mix
from gavel.llm.text import bound_batches
from gavel.llm.tokens import slices_by_bytes
from gavel.llm.words import NOT_BLANK, find_words

MIN_WORDS = 24
MIN_REPEATS = 3
# Length of the smallest blocks; shorter periods are compared word by word.
SMALLEST_BLOCK = 8
BATCH_BYTES = 2 << 20


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    n, done, size = min(len(a), len(b)), 0, 64
    while done < n:
        differ = a[done : min(n, done + size)] != b[done : min(n, done + size)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(differ), size * 4
    return n


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]])))
    return edges[::2], edges[1::2]


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of word numbers, by start and period.

    A run has the smallest ``period``, at least ``min_words`` words and ``min_repeats``
    periods (3 or more), and no neighbouring word continues it. ``longest`` is the length
    of the longest text in the sequence; texts are kept apart by numbers that occur once.
    """
    if min_repeats < 3:
        raise ValueError("runs need at least 3 repeats")
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SMALLEST_BLOCK, longest // min_repeats + 1)):
        start, end = _stretches(words[period:] == words[:-period])
        long = end - start >= max(min_words - period, (min_repeats - 1) * period)
        found.append(np.stack([start[long], end[long] + period, np.full(long.sum(), period)], axis=1))
    # The run that covers a place, as far as known, spares the catchers its larger periods.
    covered_to, covered_by = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    # Smallest periods last, so that they stay.
    for start, end, period in np.concatenate(found)[::-1].tolist():
        covered_to[start:end], covered_by[start:end] = end, period

    block, names = 1, mix(words.astype(np.uint64))
    while min_repeats * block <= longest:
        if block >= SMALLEST_BLOCK:
            watched = names[::block].repeat(block)[: max(0, len(names) - block)] == names[block:]
            later = np.flatnonzero(watched) + block
            here = later // block * block - block
            period = later - here
            new = (covered_to[here] < later + block) | (period % covered_by[here] != 0)
            order = np.lexsort((here[new], period[new]))
            last_period = last_end = 0
            for at, p in zip(here[new][order].tolist(), period[new][order].tolist()):
                if p == last_period and at < last_end:
                    continue
                end = at + _agreement(words[at:], words[at + p :])
                start = at - _agreement(words[:at][::-1], words[: at + p][::-1])
                last_period, last_end = p, end
                if end - start >= max(min_words - p, (min_repeats - 1) * p):
                    found.append(np.array([[start, end + p, p]]))
                    covered_to[start : end + p], covered_by[start : end + p] = end + p, p
        names = mix(names[:-block] * np.uint64(0x9E3779B97F4A7C15) + names[block:])
        block *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also shows with multiples of its period.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    words = find_words(texts, NOT_BLANK)
    distinct, number = words.distinct()
    n_texts = len(texts)
    # A number of its own stands behind every text.
    sequence = np.insert(number, words.first[1:], len(distinct) + np.arange(n_texts))
    size = np.diff(words.first)
    runs = find_runs(sequence, int(size.max(initial=0)), min_words, min_repeats)
    begins = words.first[:-1] + np.arange(n_texts)
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    repeated = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    keep = np.delete(np.cumsum(repeated[:-1]) == 0, words.first[1:] + np.arange(n_texts))
    fields = [runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    return size, pa.ListArray.from_arrays(pa.array(offsets), rows), words.joined(keep)


def collapse_repetitions(
    docs: DataFrame,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """The columns ``keep`` of every row, with ``_n_words``, ``_runs`` and ``_collapsed``.

    Words stand between ASCII white space. ``_runs`` lists start (word number from 0),
    length and period of every stretch of at least ``min_words`` words that repeats its
    first ``period`` words at least ``min_repeats`` times in all, by start and period.
    ``_collapsed`` is the text without the repetitions: its words joined by one space, of
    each run only the first period. A null or empty text has no words, no runs and an
    empty collapsed text. Rows are judged on their own, so repeated ones get equal results.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*keep, F.col(text_col).alias("_text"))
    found = "_n_words long, _runs array<struct<start: long, length: long, period: long>>, _collapsed string"
    schema = T.StructType(texts.drop("_text").schema.fields + T.StructType.fromDDL(found).fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text", BATCH_BYTES):
                size, runs, collapsed = _search(rows.column("_text"), min_words, min_repeats)
                columns = [*rows.columns[:-1], pa.array(size, pa.int64()), runs, collapsed.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "_n_words", "_runs", "_collapsed"])

    return texts.mapInArrow(search, schema)
