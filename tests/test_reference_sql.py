"""Every job with a DuckDB statement returns exactly the statement's rows,
on the small tables and on the tables with NULLs and repeated keys."""

import pytest

from repolake.plans import jobs
from repolake.plans.reference_sql import BY_QUERY
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_connection


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duckdb_connection(root), BY_QUERY[name])
