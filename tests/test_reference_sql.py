"""Every job with reference SQL returns exactly the rows DuckDB computes from
the same tables (multiset comparison, column names included)."""

import pytest

from compare import differences, duckdb_rows, normalised
from dealvault.jobs.catalog import JOBS
from dealvault.jobs.reference import reference_sql

REFERENCE = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, small_tables, name):
    cols, expected = duckdb_rows(REFERENCE[name], small_tables)
    df = JOBS[name](spark, small_tables)
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols
    e, a = normalised(expected), normalised(actual)
    assert e == a, differences(e, a)


def test_every_reference_names_a_job():
    assert set(REFERENCE) <= set(JOBS)
