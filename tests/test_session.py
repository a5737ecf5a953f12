"""Shared-folder helpers and the command line's job list."""

from gavel.__main__ import jobs
from gavel.session import dataset_key, model_store, new_run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark, small_dir):
    a = new_run_dir(spark, "job", small_dir)
    b = new_run_dir(spark, "job", small_dir)
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
    assert dataset_key(small_dir) in a
    assert dataset_key(small_dir) in model_store(spark, small_dir)


def test_command_line_lists_every_job():
    names = jobs()
    for name in ("clean_listings", "term_sale_rates", "train_sale_model", "roc_report", "merge_new_pages"):
        assert name in names
    assert all(not n.startswith("_") for n in names)
