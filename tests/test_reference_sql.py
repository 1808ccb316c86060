"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest

from shelfstar.jobs import loading, reporting
from shelfstar.jobs.reference_sql import job_names, reference_sql
from tests.helpers import assert_same_rows, duckdb_frame, rows_of, spark_rows

STREAM_JOBS: set[str] = set()


def _job(name):
    for module in (loading, reporting):
        if hasattr(module, name):
            return getattr(module, name)
    return None


# Weekly replays take minutes; tests/test_incremental.py checks them on made-up deliveries.
SLOW_JOBS = {"replay_deliveries_incremental", "resume_interrupted_load"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in job_names() if n not in STREAM_JOBS | SLOW_JOBS])
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    job = _job(name)
    assert job is not None, name
    df = job(spark, source)
    expected = duckdb_frame(reference_sql(name), source)
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(spark_rows(df), rows_of(expected), name)
