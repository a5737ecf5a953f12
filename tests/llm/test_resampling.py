"""Sampling towards a target collection against the definition, worked out document by document."""

import math
import re
from hashlib import sha256
from zlib import crc32

from gavel.llm import ranking
from gavel.llm.queries import target_sample
from gavel.llm.ranking import rank_highest
from gavel.llm.resampling import sample_like_target
from gavel.session import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    return [crc32(w.encode()) % 10000 for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def plain_sample(docs, target):
    corpus, wanted = [0] * 10000, [0] * 10000
    for counts, texts in ((corpus, [t for _, t in docs]), (wanted, target)):
        for b in (b for t in texts for b in buckets(t)):
            counts[b] += 1
    s, t = sum(corpus) + 10000, sum(wanted) + 10000
    gain = [math.floor(1000 * math.log((w + 1) * s / ((c + 1) * t))) for c, w in zip(corpus, wanted)]
    rows = []
    for i, text in docs:
        b = buckets(text)
        weight = sum(gain[x] for x in b) // len(b) if b else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(b), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * 10 // 100])}
    return sorted(r + (rank.get(r[0]),) for r in rows)


def test_sample_equals_its_definition(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert sorted(tuple(r) for r in target_sample(spark, small_dir).collect()) == plain_sample(docs, target)


def test_odd_rows(spark):
    text = "word " * 20
    rows = [(None, text, 1), (1, None, 1), (2, "", 1), (3, text, 1), (3, text, 1), *((i, text, 1) for i in range(4, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    target = spark.createDataFrame([(None,)], "text string")
    got = sample_like_target(docs, target, new_run_dir(spark, "odd_sample"), percent=100).collect()
    assert len(got) == len(rows)
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 11))
    assert {(r["doc_id"], r["rank"]) for r in got if r["n_features"] == 0} == {(1, None), (2, None)}
    assert [(r["score"], r["rank"]) for r in got if r["doc_id"] is None] == [(None, None)]
    assert sample_like_target(docs.limit(0), target, new_run_dir(spark, "no_sample")).count() == 0


def test_ranks_across_many_segments(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SAMPLED_ROWS", 300)
    rows = spark.range(5000, numPartitions=17).selectExpr("id", "cast(pmod(xxhash64(id), 40) as long) as points")
    got = rank_highest(rows, 1234, new_run_dir(spark, "ranks"), "points", "id").collect()
    order = sorted(got, key=lambda r: (-r["points"], r["id"]))
    assert [r["rank"] for r in order] == list(range(1, 1235)) + [None] * (5000 - 1234)
