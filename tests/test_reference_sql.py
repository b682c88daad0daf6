"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from linkedcare.plans import jobs
from linkedcare.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows, rows_of_spark

CASES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    expected = duckdb_rows(tables, reference_sql()[name], df.columns)
    assert_same_rows(rows_of_spark(df), expected)
