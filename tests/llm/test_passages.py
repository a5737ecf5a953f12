"""Benchmark passages in documents against a plain search for every window."""

import random
import re

import numpy as np

from gavel.llm import decontamination
from gavel.llm.decontamination import find_benchmark_passages
from gavel.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        window = min(size, len(item))
        for k in range(len(item) - window + 1 if window and item_id is not None else 0):
            for at in range(len(words) - window + 1):
                if words[at : at + window] == item[k : k + window]:
                    hit.update(range(at, at + window))
                    found.add(str(item_id))
    return len(words), hit, sorted(found)


def made_up(n, seed):
    rnd = random.Random(seed)
    text = lambda most, words: rnd.choice([" ", "-", ".\n"]).join(rnd.choice(words) for _ in range(rnd.randint(0, most)))
    items = [(i, text(9, ["a", "B", "ü", "d9"])) for i in range(8)] + [(3, "a a a a"), (None, "a b"), (90, None), (91, "?!")]
    docs = [None, "", "?", "a" * 3000] + [text(60, ["A", "b", "Ü", "D9", "É", "z"]) for _ in range(n)]
    return items, docs


def check(spark, items, docs, size):
    table = spark.createDataFrame([(i, t, "own") for i, t in enumerate(docs)], "doc_id long, text string, _items string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(table, wanted, size, keep=("doc_id",)).orderBy("doc_id").collect()
    assert len(got) == len(docs)
    for r, text in zip(got, docs):
        n_words, hit, found = plain_search(text, items, size)
        spans = [tuple(s) for s in r["_spans"]]
        assert (r["_n_words"], r["_items"]) == (n_words, found)
        assert sorted(k for a, b in spans for k in range(a, b)) == sorted(hit)
        # Merged: spans neither touch nor overlap.
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_passages_equal_a_plain_search(spark):
    check(spark, *made_up(120, 1), size=4)


def test_items_in_several_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 20)
    check(spark, *made_up(40, 2), size=3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, items).collect()] == [(1, 3, [], [])]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0


def test_index_finds_every_occurrence():
    rnd = np.random.default_rng(4)
    for _ in range(100):
        text = np.append(np.tile(rnd.integers(0, 5, rnd.integers(1, 60)), rnd.integers(1, 4)), 0)
        phrases = rnd.integers(1, 6, (10, 3))
        phrases[:3, 0] = 0
        got = sorted(zip(*(x.tolist() for x in PhraseIndex(text).search(phrases))))
        rows = [[x for x in p if x] for p in phrases.tolist()]
        assert got == [(i, j) for i, p in enumerate(rows) for j in range(len(text)) if text[j : j + len(p)].tolist() == p]
