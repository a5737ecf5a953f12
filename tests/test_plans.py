"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from gavel.operators import ordering
from gavel.operators.model import training_partitions
from gavel.plans import preparation
from gavel.plans.common import cleaned
from gavel.sources.tables import read_result_pages
from gavel.operators import parse


def plan_text(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_each_field_pattern_runs_once_per_page(spark, small_dir):
    spark.catalog.clearCache()  # a cached copy would show its own plan as well
    text = plan_text(cleaned(spark, small_dir))
    assert len(re.findall(r"regexp_extract_all\(html", text)) == 3


def test_cleaning_reads_only_the_columns_it_needs(spark, small_dir):
    spark.catalog.clearCache()
    text = plan_text(cleaned(spark, small_dir))
    schemas_read = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas_read == ["struct<page_id:bigint,search_term:string,html:string>"]


def test_copies_are_removed_without_shuffling_markup(spark, small_dir):
    pages = read_result_pages(spark, small_dir)
    text = plan_text(parse.parse_listings(pages, on_mismatch="skip"))
    # The only exchange carries parsed listing rows, never the html column.
    for line in text.splitlines():
        if "Exchange" in line:
            assert "html" not in line


@pytest.mark.parametrize("job", ["extract_titles", "extract_bids", "extract_prices", "normalize_titles", "label_sold"])
def test_jobs_never_shuffle_markup(spark, small_dir, job):
    spark.catalog.clearCache()
    text = plan_text(getattr(preparation, job)(spark, small_dir), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert exchanges and not any("html" in columns for columns in exchanges)


def test_training_partitions_follow_the_rows():
    assert training_partitions(5_000_000, cores=4, concurrent_fits=10) == 50
    assert training_partitions(5_000_000, cores=1000) == 1000
    assert training_partitions(3_000, cores=8) == 2 and training_partitions(0, cores=8) == 1


def test_numbering_uses_no_single_task_window_over_rows(spark, small_dir):
    df = cleaned(spark, small_dir).select("page_id", "pos")
    lines = plan_text(ordering.rank_within(df, [], ["page_id", "pos"], rank_col="row_id")).splitlines()
    # Windows run over the table of one row per slice only, never over the rows themselves.
    windows = [line for line in lines if "Window [" in line]
    assert windows and all("_slice_rows" in line for line in windows)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "keys=[_slice" in lines[i + 1]
