"""A stored warehouse continues where it stopped; stays in deals follow a product's states."""

import os

import pytest

from dealvault.jobs.load_jobs import change_log_poll
from dealvault.jobs.warehouse_jobs import continue_warehouse
from dealvault.plans import vault_build
from dealvault.sources import published


def counts(spark, house):
    tables = {n: spark.read.parquet(vault_build.table_path(house.vault, n)).count() for n in vault_build.TABLE_ORDER}
    return tables | {"history": house.history().count(), "landing": house.landing().count(), "ledger": spark.read.parquet(house.paths.ledger).count()}


def test_run_without_new_messages_changes_nothing(spark, small_tables, scratch_dir):
    root = os.path.join(scratch_dir, "house")
    before = counts(spark, continue_warehouse(spark, small_tables, root))
    assert before["landing"] and before["ledger"]
    assert counts(spark, continue_warehouse(spark, small_tables, root)) == before


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_failed_rebuild_leaves_the_old_rows(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    published.replace(spark.range(5).toDF("a"), root)
    with pytest.raises(Exception):
        published.replace(spark.range(9).selectExpr("assert_true(id < 5) is null as a"), root)
    assert published.read(spark, root, "a long").count() == 5
    assert published.replace(spark.range(2).toDF("a"), root).count() == 2
    assert len(published.unused(spark, root)) >= 1


def test_polls_continue_from_the_stored_mark(spark, small_tables, scratch_dir):
    marks = os.path.join(scratch_dir, "marks")
    first = change_log_poll(spark, small_tables, "2025-01-01 00:00:00", "2025-03-01 00:00:00", marks)
    second = change_log_poll(spark, small_tables, hi="2025-05-01 00:00:00", marks=marks)
    again = change_log_poll(spark, small_tables, hi="2025-05-01 00:00:00", marks=marks)
    whole = change_log_poll(spark, small_tables, "2025-01-01 00:00:00", "2025-05-01 00:00:00")
    assert first.count() and second.count() and again.isEmpty()
    assert first.count() + second.count() == whole.count()
    assert first.unionByName(second).exceptAll(whole).isEmpty()
