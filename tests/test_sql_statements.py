"""Test that Spark results match DuckDB for jobs that have an equivalent SQL query."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows
from waybill import jobs
from waybill.__main__ import discover_jobs
from waybill.jobs.common import load_sql_statement
from waybill.sources.tables import SCHEMAS

SQL_JOB_NAMES = sorted(file.stem for file in Path(jobs.__file__).parent.glob("*.sql"))


def _strip_timezones(row):
    return [
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in row
    ]


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{tables.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(load_sql_statement(name)).fetchall()
    actual = collect_rows(discover_jobs()[name](spark, tables.folder))
    assert_same_rows(map(_strip_timezones, actual), expected)
