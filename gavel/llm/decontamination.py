"""Finding passages of benchmark items in training documents.

Documents are taken up shard by shard. Only words that some item has can lie in a shared
passage, so the others are stops in a shard's FM-index (:mod:`gavel.llm.phrase_index`).
Every window of every item is searched there, and the places found are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.llm.phrase_index import PhraseIndex
from gavel.llm.text import bound_batches
from gavel.llm.tokens import slices_by_bytes
from gavel.llm.words import PLAIN, Words, find_words

# Bytes of text in a shard, and bytes of items that are searched for at once.
SHARD_BYTES = 4 << 20
ITEM_BYTES = 8 << 20


@dataclass
class Phrases:
    """The windows of some items: one row of word numbers (the place in ``words``, from 1) for each different window."""

    words: pa.Array
    windows: np.ndarray
    shortest: int
    # Item ``items[owner[k]]`` has window ``window[k]``.
    items: list[str]
    owner: np.ndarray
    window: np.ndarray


def cut_phrases(items: list[tuple[str, str]], size: int) -> Phrases:
    """All windows of ``size`` words of the items (id, text); an item with fewer words is one window."""
    words = find_words(pa.array([text for _, text in items], pa.large_string()), PLAIN, lower=True)
    distinct, place = words.distinct()
    rows, owner = [], []
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        item = place[a:b] + 1
        if 0 < len(item) < size:
            item = np.append(np.zeros(size - len(item), np.int64), item)
        if len(item):
            rows.append(np.lib.stride_tricks.sliding_window_view(item, size))
            owner += [i] * len(rows[-1])
    every = np.concatenate(rows) if rows else np.zeros((0, size), np.int64)
    windows, window = np.unique(every, axis=0, return_inverse=True)
    shortest = int((windows > 0).sum(axis=1).min(initial=size))
    return Phrases(distinct, windows, shortest, [i for i, _ in items], np.array(owner, np.int64), window.ravel())


def _known_stretches(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words in stretches that can hold a window, each closed by 0, and their places among all words."""
    number = pc.index_in(words.array(), phrases.words).fill_null(-1).to_numpy().astype(np.int64) + 1
    # A stop behind every text.
    number = np.insert(number, words.first[1:], 0)
    origin = np.insert(np.arange(len(words.starts)), words.first[1:], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], number > 0, [False]])))
    start, end = edges[::2], edges[1::2]
    long = end - start >= phrases.shortest
    inside = np.zeros(len(number) + 1, np.int8)
    inside[start[long]] = 1
    inside[end[long] + 1] -= 1
    take = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    return number[take], origin[take]


def _spans(hit: np.ndarray, words: Words) -> pa.ListArray:
    """Per text, first and end number of every run of hit words."""
    own_first = words.first[:-1]
    mark = np.insert(hit, words.first[1:], False)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mark, [False]])))
    text = np.searchsorted(own_first + np.arange(len(own_first)), edges[::2], side="right") - 1
    begin = own_first[text] + text
    fields = [pa.array(edges[::2] - begin, pa.int64()), pa.array(edges[1::2] - begin, pa.int64())]
    offsets = np.searchsorted(text, np.arange(len(own_first) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "end"]))


def _search(texts: pa.Array, spans: list, found: list, phrases: Phrases) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
    """Number of words, merged spans and items of every text; ``spans`` and ``found`` are from earlier searches."""
    words = find_words(texts, PLAIN, lower=True)
    change = np.zeros(len(words.starts) + 1, np.int64)
    for first, earlier in zip(words.first.tolist(), spans):
        for span in earlier:
            change[first + span["start"]] += 1
            change[first + span["end"]] -= 1
    items = [set(f) for f in found]
    known, origin = _known_stretches(words, phrases)
    if len(known):
        window, place = PhraseIndex(known).search(phrases.windows)
        begin = origin[place]
        np.add.at(change, begin, 1)
        np.add.at(change, begin + (phrases.windows[window] > 0).sum(axis=1), -1)
        # Texts and windows first, as many places show the same pair.
        text = np.searchsorted(words.first, begin, side="right") - 1
        pairs = np.unique(text * len(phrases.windows) + window)
        order = np.argsort(phrases.window, kind="stable")
        at = np.searchsorted(phrases.window[order], np.arange(len(phrases.windows) + 1))
        for t, w in zip((pairs // len(phrases.windows)).tolist(), (pairs % len(phrases.windows)).tolist()):
            items[t].update(phrases.items[i] for i in phrases.owner[order[at[w] : at[w + 1]]])
    return np.diff(words.first), _spans(np.cumsum(change[:-1]) > 0, words), [sorted(i) for i in items]


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``ITEM_BYTES``, as (id, text); one empty block without items."""
    block, size, blocks = [], 0, 0
    wanted = items.select(F.col(id_col).cast("string"), F.col(text_col))
    for item_id, text in wanted.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= ITEM_BYTES:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    keep: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The columns ``keep`` of every document, with ``_n_words``, ``_spans`` and ``_items``.

    Words are runs of digits, a-z and characters beyond ASCII once A-Z are lower-cased.
    Wherever ``size`` consecutive words of an item stand in a document (all words of an
    item that has fewer), they are part of a span: ``_spans`` lists number of the first
    word and of the word behind the last, in order and merged where they touch.
    ``_items`` lists the ids, as strings in order, of the items found. Null and empty texts
    have no words; items without a text, a word or an id are left out, and those that share
    an id count as one. Items are searched for in blocks of bounded size, each in a pass
    over the documents.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*keep, F.col(text_col).alias("_text"))
    found = T.StructType.fromDDL("_n_words long, _spans array<struct<start: long, end: long>>, _items array<string>")
    schema = T.StructType(texts.schema.fields + found.fields)
    names = schema.names

    def search_for(block: list[tuple[str, str]]):
        shared = docs.sparkSession.sparkContext.broadcast(cut_phrases(block, size))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices_by_bytes(batch, "_text", SHARD_BYTES):
                    earlier = [rows.column(c).to_pylist() for c in ("_spans", "_items")]
                    n_words, spans, items = _search(rows.column("_text"), *earlier, shared.value)
                    columns = [*rows.columns[:-3], pa.array(n_words, pa.int64()), spans, pa.array(items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, names)

        return search

    none = [F.array().cast(found[c].dataType).alias(c) for c in ("_spans", "_items")]
    result = texts.select("*", F.lit(0).cast("long").alias("_n_words"), *none)
    for block in _blocks(items, item_id_col, item_text_col):
        result = result.mapInArrow(search_for(block), schema)
    return result.drop("_text")
