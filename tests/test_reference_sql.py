"""Every query with reference SQL returns exactly the SQL's rows."""

import os

import pytest

from sideline import jobs
from sideline.sql import available, reference_sql
from tests.compare import diff, duck_rows, duckdb_over, spark_rows

FOLDERS = ["sf0.001", "odd"]
# Stream queries end equal to these same statements; their runs are tested elsewhere.
BATCH_QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    if not os.path.exists(f"{tables}/game_feed.parquet"):
        pytest.skip(f"no tables in {tables}")
    cols, got = spark_rows(getattr(jobs, name)(spark, tables))
    expected = duck_rows(duckdb_over(tables), reference_sql(name), cols)
    assert got == expected, diff(got, expected)
