"""Exact, near and line duplicates against brute force on made-up documents."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gavel.llm import fuse_filter, line_dedup, near_dedup, shingles
from gavel.llm.components import connected_components
from gavel.llm.exact_dedup import exact_duplicate_groups
from gavel.llm.line_dedup import drop_repeated_lines
from gavel.llm.near_dedup import CHUNK, POSITIONS, _close_pairs, near_duplicate_groups
from gavel.llm.text import id_range

SCHEMA = "doc_id long, text string, id int, batch string, component long, keeper int"


def _texts():
    """Random words, exact copies, near copies of several degrees, shared lines, and odd texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [None, "", " \n\t", "one", "One", "two words", "\n\n", "x " * 3000]
    boiler = ["This line stands in many of the documents here " + str(i) for i in range(3)]
    for _ in range(25):
        base = prose(rng.randint(8, 120)).split(" ")
        texts += [" ".join(base)] * rng.randint(1, 4)
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(1, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            lines = [" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)]
            texts.append("\n".join(lines + rng.sample(boiler, rng.randint(0, 1)) * rng.randint(1, 2)))
    rng.shuffle(texts)
    return texts


TEXTS = _texts()


def _docs(spark, texts=TEXTS):
    rows = [(7 * i, t, 1, "x", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_fuse_filter_holds_its_keys():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 10, 1000, 50_000):
        keys = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        built = fuse_filter.build(keys)
        assert fuse_filter.passes(built, keys).all()
        assert fuse_filter.passes(built, rng.integers(0, 1 << 64, 10_000, dtype=np.uint64)).mean() < 0.02


@pytest.mark.parametrize("batches", [1, 3])
def test_exact_duplicates(spark, tmp_path, batches):
    got = exact_duplicate_groups(_docs(spark), str(tmp_path / "x"), batches).orderBy("doc_id").collect()
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(text or "", []).append(7 * i)
    want = []
    for i, text in enumerate(TEXTS):
        ids = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        want.append((7 * i, max(ids), len(ids), max(ids) == 7 * i, digest))
    assert [tuple(r) for r in got] == want


def test_close_signatures_meet_behind_smaller_ids(spark, tmp_path):
    rng = np.random.default_rng(3)
    twin = rng.integers(0, 1 << 16, POSITIONS, dtype=np.uint16)
    rows = [(1000, twin.tobytes()), (1001, twin.tobytes())]
    # Under every key of the twins stands a smaller id that has nothing else in common with them.
    for start in range(0, POSITIONS, CHUNK):
        for left_out in range(CHUNK):
            other = rng.integers(0, 1 << 16, POSITIONS, dtype=np.uint16)
            same = [start + k for k in range(CHUNK) if k != left_out]
            other[same] = twin[same]
            rows.append((len(rows), other.tobytes()))
    sets = spark.createDataFrame(rows, "id long, signature binary")
    assert {frozenset(r) for r in _close_pairs(sets, str(tmp_path)).collect()} == {frozenset((1000, 1001))}


def test_near_duplicates(spark, tmp_path):
    got = near_duplicate_groups(_docs(spark), str(tmp_path / "x")).orderBy("doc_id").collect()
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(TEXTS)))
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [tuple(r) for r in got] == [(7 * i, len(sets[i]), 7 * g, g == i) for i, g in enumerate(group)]


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines(spark, tmp_path, batches):
    got = drop_repeated_lines(_docs(spark), str(tmp_path / "x"), batches=batches).orderBy("doc_id").collect()
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    keeper = {line: max(ids) for line, ids in holders.items() if len(ids) >= 5}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), i) == i]
        assert (got[i]["text"], got[i]["_n_lines"], got[i]["_n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert keeper and got[0]["keeper"] == 3


def test_later_batches_of_lines_meet_merged_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "BATCH_DOCS", len(TEXTS) // 4)
    drop_repeated_lines(_docs(spark), str(tmp_path / "x"))
    assert (tmp_path / "x/index/level=1/run=3").is_dir() and (tmp_path / "x/index/level=0/run=4").is_dir()
    assert not spark.catalog.listTables("default", "line_index_*")


def test_later_batches_meet_runs_where_they_lie(spark, tmp_path, capsys):
    lines = spark.range(900).selectExpr("id as doc_id", "id % 200 as h1", "id % 2 as h2")
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for low in (600, 300):
            index.add(lines.where(f"doc_id >= {low} and doc_id < {low + 300}"))
        index.news(lines.where("doc_id < 300")).explain()
        joined = capsys.readouterr().out
        index.repeated(2).explain()
        merged = capsys.readouterr().out
        index.add(lines.where("doc_id < 300"))
        found = {tuple(r) for r in index.repeated(2).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        index.close()
    # Only the new batch is shuffled; runs are joined and merged in their buckets.
    assert joined.count("SortMergeJoin") == joined.count("Exchange") == 1 and "Bucketed: true" in joined
    assert "Exchange" not in merged and "Bucketed: true" in merged
    holders = {}
    for i in range(900):
        holders.setdefault((i % 200, i % 2), []).append(i)
    assert found == {(*line, len(ids), max(ids)) for line, ids in holders.items() if len(ids) > 1}


@pytest.mark.parametrize("share", [0, 0.01, 1])
def test_lines_held_by_very_many_documents(spark, monkeypatch, share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", share)
    lines = spark.range(1000).selectExpr("id as doc_id", "if(id % 3 = 0, -1, id % 200) as h1", "0L as h2")
    repeated = lines.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where("n_docs >= 4")
    got = {(r["doc_id"], r["h1"], r["keeper"]) for r in line_dedup._with_keepers(lines, repeated).collect()}
    rows = [(i, -1 if i % 3 == 0 else i % 200) for i in range(1000)]
    holders = {h: [i for i, g in rows if g == h] for _, h in rows}
    assert got == {(i, h, max(holders[h])) for i, h in rows if len(holders[h]) >= 4}


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, (3, 3), (200, 7), (7, 200), (None, 9)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [*range(7, 60), 200]}


def test_few_links_stay_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "150", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
        assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(21)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_rows_without_id_and_repeated_rows(spark, tmp_path):
    text = "the same seven words in every row"
    docs = spark.createDataFrame([(None, text), (None, "other"), (4, text), (4, text), (2, text)], "doc_id long, text string")
    exact = exact_duplicate_groups(docs, str(tmp_path / "a"), 2).where("group_size = 4").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["keep_id"], r["kept"]) for r in exact] == [(None, 4, False), (2, 4, False), (4, 4, True), (4, 4, True)]
    near = near_duplicate_groups(docs, str(tmp_path / "b")).orderBy("doc_id", "n_shingles").collect()
    assert [(r["doc_id"], r["component_id"], r["kept"]) for r in near] == [
        (None, None, True), (None, None, True), (2, 2, True), (4, 2, False), (4, 2, False),
    ]
    assert drop_repeated_lines(docs, str(tmp_path / "c"), 1, 2).where("doc_id is null and text != ''").count() == 2


def test_empty_tables(spark, tmp_path):
    empty = _docs(spark).where("doc_id < 0")
    assert exact_duplicate_groups(empty, str(tmp_path / "a")).count() == 0
    assert near_duplicate_groups(empty, str(tmp_path / "b")).count() == 0
    assert drop_repeated_lines(empty, str(tmp_path / "c")).count() == 0


def test_id_ranges_stay_flat_expressions(spark):
    ids = spark.range(10_000).union(spark.createDataFrame([(None,)], "id long"))
    found = ids.select("id", id_range(ids, "id", 2000).alias("range")).orderBy("id").collect()
    ranges = [r["range"] for r in found]
    assert ranges[0] == ranges[1] == 0 and ranges[-1] == 1999 and ranges[1:] == sorted(ranges[1:])
    assert max(Counter(ranges[1:]).values()) <= 15


def test_shingles_do_not_depend_on_the_stretches_they_are_hashed_in(monkeypatch):
    texts = pa.array(["one Two  three\tfour five six sevenseven", None, "", "x" * 100, "a b c d e a b c d e " * 9])
    whole = shingles.shingle_sets(texts)
    monkeypatch.setattr(shingles, "STRETCH", 7)
    assert [s.tolist() for s in shingles.shingle_sets(texts)] == [s.tolist() for s in whole]


def test_blocks_of_one_family_are_spread_over_tasks(spark, capsys):
    members = spark.range(4000).selectExpr("1 as family", "id", "id < 1000 as stray", "4000 as n_members", "1000 as n_strays")
    members = members.repartition(8, "family")
    blocks = near_dedup._in_blocks(members, "family", 256).applyInArrow(lambda block: block.select(["id"]), "id long")
    blocks.explain()
    # The exchange below the comparison deals by block, not by family.
    assert "hashpartitioning(family" in (plan := capsys.readouterr().out)
    assert re.search(r"hashpartitioning\(family#\w+, i#\w+, j#\w+", plan)
