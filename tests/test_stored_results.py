"""Stored models and streams when pages arrive, and when no model was trained."""

import os
import shutil

import pytest

from gavel.operators.model import BundleNotFound
from gavel.plans import streams, training
from gavel.session import table_state


@pytest.fixture()
def tables(spark, small_dir, tmp_path):
    """A copy of the small tables whose result pages are a folder that can grow."""
    stored = spark.read.parquet(os.path.join(small_dir, "result_pages.parquet"))
    stored.where("page_id % 2 = 0").write.parquet(str(tmp_path / "result_pages.parquet"))
    shutil.copy(os.path.join(small_dir, "score_requests.parquet"), tmp_path)
    return str(tmp_path), lambda: stored.where("page_id % 2 != 0").write.mode("append").parquet(str(tmp_path / "result_pages.parquet"))


def test_scoring_without_a_model_fails(spark, tables):
    for job in (training.score_ad_requests, training.load_model, streams.streaming_score_requests):
        with pytest.raises(BundleNotFound, match="run the training job first"):
            job(spark, tables[0])


def test_table_state_follows_the_files(spark, tables):
    folder, arrive = tables
    path = folder + "/result_pages.parquet"
    before = table_state(spark, path)
    assert table_state(spark, path) == before
    arrive()
    assert table_state(spark, path) != before
