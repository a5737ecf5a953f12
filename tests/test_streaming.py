"""Streams stop and resume without loss or doubles, and end where the batch jobs end."""

import os
import shutil
import tempfile

import pytest
from compare import assert_same, canonical
from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel import schemas
from gavel.operators import merge, parse
from gavel.plans import preparation, streams
from gavel.plans.common import cleaned
from gavel.sources.tables import read_result_pages
from gavel.streaming import pages as streaming


@pytest.fixture()
def arrival(spark, small_dir):
    """Stored pages split into three arrival files, the last one also repeating earlier pages."""
    root = tempfile.mkdtemp(prefix="gavel-stream-")
    src = os.path.join(root, "incoming")
    stored = read_result_pages(spark, small_dir)
    ordered = stored.withColumn("_part", F.ntile(3).over(Window.orderBy("page_id", "fetched_at")))
    for part in (1, 2, 3):
        rows = ordered.where(F.col("_part") == part).drop("_part")
        if part == 3:
            rows = rows.unionByName(ordered.where(F.col("_part") == 1).drop("_part"))
        rows.coalesce(1).write.parquet(os.path.join(root, f"part{part}"))
    return root, src, stored


def _deliver(root, src, part):
    os.makedirs(src, exist_ok=True)
    folder = os.path.join(root, f"part{part}")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(src, f"result_pages_{part}_{name}"))


def _stream(spark, src):
    return streaming.read_stream(spark, src, schemas.RESULT_PAGES, "result_pages_*.parquet", files_per_trigger=1)


def test_ingest_resumes_without_loss_or_doubles(spark, small_dir, arrival):
    root, src, _ = arrival
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    _deliver(root, src, 1)
    _deliver(root, src, 2)
    streaming.ingest_stream(_stream(spark, src), table, ckpt)
    first = streaming.read_ingested(spark, table).count()
    assert first > 0
    # Restart: a new run of the same query picks up only the new file.
    _deliver(root, src, 3)
    streaming.ingest_stream(_stream(spark, src), table, ckpt)
    out = streaming.read_ingested(spark, table)
    assert out.count() == out.select("page_id", "pos").distinct().count()
    assert_same(out.select(*schemas.LISTING_COLUMNS), small_dir, preparation.LISTINGS_SQL)


def test_jobs_follow_a_folder_of_files(spark, arrival, tmp_path):
    root, _, _ = arrival
    tables = tmp_path / "tables"
    table = tables / "result_pages.parquet"
    table.mkdir(parents=True)
    batch = lambda: canonical(preparation.ingest_result_pages(spark, str(tables)).collect())
    streamed = lambda: canonical(streams.incremental_ingest_pages(spark, str(tables)).collect())

    def put(part, name):
        folder = os.path.join(root, f"part{part}")
        [source] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        shutil.copy(os.path.join(folder, source), table / name)

    put(1, "a.parquet")
    first = streamed()
    assert first == batch() != []
    # A new file is added to what is there; a replaced one starts the job anew.
    put(2, "b.parquet")
    assert streamed() == batch() != first
    put(3, "a.parquet")
    assert streamed() == batch()
    hourly = streams.streaming_page_quality_hourly(spark, str(tables)).agg(F.sum("n_pages")).first()[0]
    pages = read_result_pages(spark, str(tables)).where("fetched_at is not null").select("page_id").distinct().count()
    assert hourly == pages


def test_merging_rewrites_only_the_parts_it_touches(spark, small_dir, tmp_path):
    listings = parse.parse_listings(read_result_pages(spark, small_dir), on_mismatch="skip").cache()
    table = merge.PartedTable(spark, str(tmp_path / "listings"), schemas.LISTINGS, merge.LISTING_KEY, n_parts=8)
    assert table.read().count() == 0
    table.merge(listings.where("page_number > 1"))
    before = table.versions()
    one_page = listings.where(F.col("page_id") == listings.where("page_number > 1").first()["page_id"])
    table.merge(one_page.withColumn("price", F.lit("1")))
    after = table.versions()
    assert sum(before[p] != after[p] for p in before) == 1 and before.keys() == after.keys()
    assert table.read().where("price = 1").count() >= one_page.count()
    for _ in range(2):
        table.merge(listings)
        assert canonical(table.read().collect()) == canonical(listings.collect())


def test_replayed_batch_writes_nothing(spark, arrival):
    from gavel.streaming.sinks import CommitLogTable

    root, _, stored = arrival
    sink = CommitLogTable(spark, os.path.join(root, "log"), schemas.LISTINGS)
    rows = parse.parse_listings(stored, on_mismatch="skip")
    assert sink.write_batch(rows, 0) is True
    assert sink.write_batch(rows, 0) is False
    assert sink.read().count() == rows.count()


def test_cleaned_table_is_compacted_and_goes_on(spark, small_dir, arrival):
    root, src, _ = arrival
    table, ckpt = os.path.join(root, "compacted"), os.path.join(root, "ck-compacted")
    for part in (1, 2, 3):
        _deliver(root, src, part)
        streaming.clean_stream(_stream(spark, src), table, ckpt, compact_every=2)
    rows = streaming.CommitLogTable(spark, table, streaming.CLEAN_STATE).read()
    # One snapshot of the first two batches, and the third batch after it.
    assert {r["_batch"] for r in rows.select("_batch").distinct().collect()} == {1, 2}
    before = rows.where("_batch = 1")
    assert before.count() == before.select(*streaming.GROUP_KEY).distinct().count()
    want = cleaned(spark, small_dir).select(*schemas.CLEAN_COLUMNS)
    assert canonical(streaming.read_clean(spark, table).collect()) == canonical(want.collect())


def test_count_tables_are_compacted_and_go_on(spark, small_dir, arrival):
    root, src, _ = arrival
    jobs = {
        "terms": (streaming.term_count_stream, streaming.TERM_STATE, streaming.read_term_counts, preparation.TERM_COUNTS_SQL),
        "hours": (streaming.hourly_quality_stream, streaming.HOURLY_STATE, streaming.read_hourly_quality, streams.PAGE_QUALITY_HOURLY_SQL),
        "days": (streaming.daily_sales_stream, streaming.DAILY_STATE, streaming.read_daily_sales, streams.DAILY_SALE_COUNTS_SQL),
    }
    for part in (1, 2, 3):
        _deliver(root, src, part)
        for name, (run, *_) in jobs.items():
            run(_stream(spark, src), os.path.join(root, f"few-{name}"), os.path.join(root, f"ck-few-{name}"), compact_every=2)
    for name, (_, state, read, sql) in jobs.items():
        table = os.path.join(root, f"few-{name}")
        rows = streaming.CommitLogTable(spark, table, state).read()
        assert {r["_batch"] for r in rows.select("_batch").distinct().collect()} == {1, 2}
        assert_same(read(spark, table), small_dir, sql)


def test_clean_and_word_count_streams_match_batch(spark, small_dir, arrival):
    root, src, _ = arrival
    for part in (1, 2, 3):
        _deliver(root, src, part)
    streaming.clean_stream(_stream(spark, src), os.path.join(root, "clean"), os.path.join(root, "ck1"))
    got = streaming.read_clean(spark, os.path.join(root, "clean"))
    want = cleaned(spark, small_dir).select(*schemas.CLEAN_COLUMNS)
    assert canonical(got.collect()) == canonical(want.collect())
    streaming.term_count_stream(_stream(spark, src), os.path.join(root, "terms"), os.path.join(root, "ck2"))
    assert_same(streaming.read_term_counts(spark, os.path.join(root, "terms")), small_dir, preparation.TERM_COUNTS_SQL)


def test_merge_is_an_upsert_and_idempotent(spark, small_dir):
    stored = read_result_pages(spark, small_dir)
    existing = parse.parse_listings(stored.where(F.col("page_number") <= 3), on_mismatch="skip")
    batch = parse.parse_listings(stored, dedup_copies=False, on_mismatch="skip")
    once = merge.merge_listings(existing, batch)
    twice = merge.merge_listings(once, batch)
    assert canonical(once.collect()) == canonical(twice.collect())
    assert canonical(once.collect()) == canonical(parse.parse_listings(stored, on_mismatch="skip").collect())
    # A changed row in the batch replaces the stored one; unrelated rows stay.
    changed = batch.orderBy("page_id", "pos").limit(1).withColumn("price", F.lit("1"))
    updated = merge.merge_listings(once, changed)
    key = changed.select("page_id", "pos").collect()[0]
    assert updated.where((F.col("page_id") == key.page_id) & (F.col("pos") == key.pos)).collect()[0].price == "1"
    assert updated.count() == once.count()


def test_scoring_stream_scores_each_request_once(spark, small_dir, tmp_path):
    from gavel.operators import model as M
    from gavel.operators.features import valid_requests
    from gavel.sources.tables import read_score_requests

    requests = read_score_requests(spark, small_dir)
    model = M.fit_sale_model(cleaned(spark, small_dir), 0.04, 0.8, maxIter=5)
    src = tmp_path / "incoming"
    ordered = requests.withColumn("_part", F.ntile(2).over(Window.orderBy("requested_at", "request_id")))
    for part in (1, 2):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(str(tmp_path / f"r{part}"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def deliver(part):
        os.makedirs(src, exist_ok=True)
        folder = tmp_path / f"r{part}"
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(folder / name, src / f"score_requests_{part}_{name}")

    def run():
        stream = streaming.read_stream(spark, str(src), schemas.SCORE_REQUESTS, "score_requests_*.parquet")
        streaming.score_stream(stream, model, table, ckpt)

    deliver(1)
    run()
    deliver(2)
    run()
    got = streaming.read_scores(spark, table)
    assert got.count() == got.select("request_id").distinct().count() == valid_requests(requests).count()
    batch = M.score_listings(
        model, valid_requests(requests).select("request_id", "ad_title", F.col("price_value").alias("price"))
    ).select("request_id", F.col("sold_probability").alias("expected"))
    assert got.join(batch, "request_id").where(F.col("sold_probability") != F.col("expected")).count() == 0
