"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from __future__ import annotations

import inspect

import duckdb
import pytest

from lexishard.plans import all_jobs
from lexishard.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def jobs_with_sql():
    for name, job in all_jobs().items():
        if sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_sql()))
def test_job_matches_reference_sql(spark, tables, job, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{tables.folder}/{name}.parquet'")
        expected = conn.sql(sql)
        result_df = job(spark, tables.folder)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df, expected.fetchall())
