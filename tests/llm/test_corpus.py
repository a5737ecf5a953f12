"""Language, mixing, vector search, URL rules and the whole pipeline on small tables."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from gavel.llm import language, vector_search
from gavel.llm.language import fit_languages, held_out, identify_languages
from gavel.llm.mixing import sample_to_targets, with_topic_and_tokens
from gavel.llm.queries import MIX_KEEP, MIX_POWERS
from gavel.llm.topics import distinct_words, learn_topics
from gavel.llm.url_rules import judge_urls
from gavel.llm.vector_search import top_matches


def test_held_out_languages_are_found(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    tested = docs.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    found = identify_languages(tested, model, keep=("lang",)).collect()
    assert np.mean([r["lang"] == r["_lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["_score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    learn = spark.createDataFrame([("the cat sat", "en"), ("le chat noir", "fr"), (None, "de"), ("x", None)], "text string, lang string")
    model = fit_languages(learn)
    assert model.languages == ["en", "fr"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "the cat"), (5, "猫" * 9), (5, "猫" * 9)], "score int, text string")
    got = identify_languages(odd, model, keep=("score",)).orderBy("score").collect()
    assert got[4] == got[5] and [r["_n_trigrams"] > 0 for r in got] == [False] * 3 + [True] * 3
    assert identify_languages(odd.limit(0), model).count() == 0
    assert [r["_lang_pred"] for r in got[:4]] == ["und", "und", "und", "en"] and got[4]["_lang_pred"] in ("en", "fr")
    nothing = identify_languages(odd.select("text"), fit_languages(learn.where("lang = 'xx'"))).collect()
    assert {r["_lang_pred"] for r in nothing} == {"und"}


def test_long_texts_are_bundled_in_pieces(monkeypatch):
    texts = ["the cat sat on the mat " * 40, "le chat noir", "", "x" * 500]
    whole, n_whole = language.bundles(texts)
    monkeypatch.setattr(language, "PIECE", 100)
    cut, n_cut = language.bundles(texts)
    assert n_whole.tolist() == n_cut.tolist() and n_cut[2] == 0
    for a, b in zip(whole, cut):
        assert a @ b >= 0.999 * np.linalg.norm(a) * np.linalg.norm(b)


def test_language_stage_rejects_by_score_and_length(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text", "lang")
    # Made up for the test: random letters as corrupted text, and a short clean one.
    rng = np.random.default_rng(1)
    noise = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz    "), 600)) for _ in range(20)]
    more = [(-1 - i, text, None) for i, text in enumerate([*noise, "The end", "12 ?!", None])]
    docs = docs.union(spark.createDataFrame(more, docs.schema)).withColumn("score", F.lit("own")).cache()
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.where("doc_id >= 0").count() == 200
    assert [r["doc_id"] for r in kept.where("doc_id < 0").collect()] == [-21]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 221
    new = docs.withColumn("lang", F.expr("nullif(lang, 'de')"))
    german = docs.where("lang = 'de'").select("doc_id")
    assert corpus_pipeline.keep_known_languages(spark, new, "").join(german, "doc_id").count() < german.count() / 4


def _mix(spark, n=600):
    rows = [(i, "word " * (5 + i % 7), None if i % 11 == 0 else "ab"[i % 5 == 0], "lm"[i % 3 == 0], 9) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")


def test_mixing_meets_the_targets(spark):
    wanted = spark.createDataFrame([("l", 0.5), ("m", 0.5)], "value string, share double")
    drawn = sample_to_targets(_mix(spark), {"source": 0.0}, {"lang": wanted}).cache()
    expected = F.sum(F.col("_tokens") * F.col("_probability"))
    for margin, parts in (("source", 3), ("lang", 2)):
        sums = [r[1] for r in drawn.groupBy(margin).agg(expected).collect()]
        assert len(sums) == parts and max(sums) / min(sums) < 1.01
    assert drawn.count() == 600 and 0.999 < drawn.agg(F.max("_probability")).first()[0] <= 1
    expected, sampled = drawn.agg(F.sum("_probability"), F.count_if("_sampled")).first()
    assert abs(expected - sampled) < 60
    assert sample_to_targets(_mix(spark).limit(0), {"source": 0.5}).count() == 0


def test_topics_follow_the_words(spark):
    # Made up for the test: two kinds of texts that share most words, an empty and a missing one.
    cooking, sailing = "then we stir the soup and the salt with it", "then we turn the boat and the sail with it"
    rows = [(i, (cooking, sailing)[i % 2] + f" number{i} ") for i in range(60)] + [(60, ""), (61, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    topics = learn_topics(docs, n_topics=2)
    assert {"soup", "boat"} <= set(topics.markers) and "then" not in topics.markers
    found = {r["doc_id"]: r["_topic"] for r in with_topic_and_tokens(docs, topics).collect()}
    assert {found[i] for i in range(0, 60, 2)} != {found[i] for i in range(1, 60, 2)}
    assert len(set(found.values())) == 2 and found[60] == found[61]
    assert learn_topics(docs.limit(0)).markers == []
    flags = np.array([r[0] for r in docs.select(topics.flags()).collect()])
    distance = ((flags[:, None] - np.array(topics.centres)[None]) ** 2).sum(axis=2)
    assert distance.argmin(axis=1).tolist() == [found[i] for i in range(62)]


def test_topics_are_learnt_from_long_texts_too(spark):
    # Made up for the test: texts of 240,000 bytes, in which one word stands only at the end.
    rows = [(i, "and then " * 26_000 + ("soup", "boat")[i % 2] * 1_500 + " " + ("stir ", "sail ")[i % 2]) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.where("doc_id = 0").select(distinct_words()).first()[0]
    assert set(found) == {"", "and", "then", "soup" * 1_500, "stir"} and len(found) == 5
    topics = learn_topics(docs, n_topics=2)
    assert {"stir", "sail"} <= set(topics.markers) and "then" not in topics.markers


def test_a_tiny_source_hardly_changes_the_share_kept(spark):
    docs = _mix(spark, 3000)
    stray = spark.createDataFrame([(10**6, "one", "stray", "l", 9)], docs.schema)
    kept = F.sum(F.col("_tokens") * F.col("_probability")) / F.sum("_tokens")
    for rows in (docs, docs.union(stray)):
        drawn = corpus_pipeline.mix_sources(spark, rows, "")
        assert abs(drawn.count() / rows.count() - MIX_KEEP) < 0.05
        chances = sample_to_targets(rows, MIX_POWERS, keep=MIX_KEEP).cache()
        assert abs(chances.agg(kept).first()[0] - MIX_KEEP) < 1e-6
    assert chances.where("source = 'stray'").first()["_probability"] == 1
    assert sample_to_targets(docs, MIX_POWERS, keep=1.0).agg(F.min("_probability")).first()[0] > 1 - 1e-9


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [None] * 12), (1020, [float("nan")] * 12), (1030, [float("inf")] * 12), (1040, []), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_matches(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 300, 10):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, rank, i, score[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want
    few = top_matches(table.where("vec_id < 3"), F.lit(True), k=5)
    assert few.count() == 6 and top_matches(table.limit(0), F.lit(True)).count() == 0


def test_vector_search_over_shards_and_large_values(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(9)
    for scale in (1, 3e5):
        vectors = np.round(rng.normal(size=(400, 64)) * np.geomspace(1, 0.02, 64) * scale, 3)
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        whole = np.floor(vectors * 1024).astype(int)
        want = []
        for q in range(0, 400, 20):
            score = whole @ whole[q]
            order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:10]
            want += [(q, rank, i, score[i]) for rank, i in enumerate(order, 1)]
        got = top_matches(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
        assert [tuple(r) for r in got] == want


def test_url_rules(spark):
    listed = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block"), ("org", None, "block"), ("org", None, "allow")]
    many = [(f"host{i}.info", "/", "block") for i in range(300)]
    rules = spark.createDataFrame(listed + many, "host string, path string, verdict string")
    cases = [
        ("https://Example.com/en/1?x#y", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://x.net/espresso", "x.net", "/espresso", "net/es", "block"),
        ("http://x.net/ES/", "x.net", "/ES/", None, "allow"),
        ("http://x.org?u=http://example.com/en/", "x.org", "", "org", "block"),
        ("x://host7.info/://", "host7.info", "/://", "host7.info/", "block"),
        ("http://host7.info.uk/", "host7.info.uk", "/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://..com/", "..com", "/", "com/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "rule") for i, c in enumerate(cases * 2)], "page_id long, url string, rule string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in cases * 2]
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), unlisted="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_pipeline_stages(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "12", "en", "s", 2)], docs.schema)
    columns, docs, counts = docs.columns, docs.unionByName(odd), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        assert docs.columns == columns or name == "packing"
    assert counts[0] == 200 and counts[0] >= counts[1] > counts[2] > counts[3] > 0
    assert docs.select("doc_id").distinct().count() == counts[3]
