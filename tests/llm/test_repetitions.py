"""Repeated stretches of words against a plain search over every period."""

import random

import numpy as np
import pytest

from gavel.llm.queries import repetition_report
from gavel.llm.repetitions import collapse_repetitions, find_runs


def plain_runs(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(min_words, min_repeats * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(n, seed):
    rnd = random.Random(seed)
    texts = [None, "", " \n ", "one", "a " * 24, "a " * 23, "a b " * 200 + "a a", "x" * 5000]
    while len(texts) < n:
        words = []
        for _ in range(rnd.randint(1, 5)):
            unit = [rnd.choice("abcdé"[: rnd.randint(1, 5)]) for _ in range(rnd.randint(1, 60))]
            unit *= rnd.choice([1, 2, 3, 4, 7])
            words += unit[: len(unit) - rnd.randint(0, 3)]
        texts.append(rnd.choice([" ", "\n ", "\t"]).join(words) + rnd.choice(["", " ", "\n"]))
    return texts


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts(200, 1)
    # A second column named like one of the result's parts, a missing id and repeated rows.
    rows = [(i if i != 3 else None, t, "start") for i, t in enumerate(texts)] + [(5, texts[5], "start")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    got = collapse_repetitions(docs, keep=("doc_id", "start", "text")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r["text"] or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r["_runs"]] == runs
        assert r["_n_words"] == len(words) and r["_collapsed"] == without(words, runs)


def test_other_limits_and_long_periods():
    rnd = np.random.default_rng(3)
    words = np.tile(rnd.integers(0, 1000, 700), 5)[:3100]
    assert find_runs(words, len(words)).tolist() == [[0, 3100, 700]]
    few = rnd.integers(0, 2, 300)
    got = [(s, e - s, p) for s, e, p in find_runs(few, 300, min_words=6, min_repeats=4).tolist()]
    assert got == plain_runs(few.tolist(), 6, 4)
    with pytest.raises(ValueError):
        find_runs(few, 300, min_repeats=2)


def test_report_names_the_run_with_most_repeats(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 13 + ["y"] + ["f"] * 24 + ["z"] + ["g"] * 24)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = repetition_report(docs).orderBy("doc_id").collect()
    assert one[:6] == (1, 4, 27 + 1 + 26 + 1, 24, 1, 24000)
    assert two[:6] == (2, 0, None, None, None, None) and two["runs_sha256"] == two["collapsed_sha256"]
    assert repetition_report(docs.limit(0)).count() == 0
