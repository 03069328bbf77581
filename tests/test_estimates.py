"""Estimates stay within their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from repolake.plans import datasets, estimates, reports
from repolake.sources.tables import Sources
from tests.conftest import data_dir
from repolake.settings import STANDARD_AS_OF


@pytest.fixture(scope="module")
def lake(spark):
    return datasets.build_lake_rows(Sources.read(spark, data_dir("sf0.01")), STANDARD_AS_OF).cache()


def test_distinct_repos_per_package(lake):
    exact = {r["package_name"]: r["n_repos"] for r in reports.package_repo_reach(lake).collect()}
    est = {r["package_name"]: r["n_repos_est"] for r in estimates.approx_distinct_repos_per_package(lake).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_top_packages_heavy_hitters(lake):
    imports = datasets.package_imports(lake)
    total = imports.count()
    exact = {r["package_name"]: r["n"] for r in imports.groupBy("package_name").agg(F.count("*").alias("n")).collect()}
    est = {r["package_name"]: r["n_est"] for r in estimates.approx_top_packages(imports).collect()}
    assert all(k in est for k, n in exact.items() if n >= 0.01 * total)
    assert all(exact[k] >= 0.005 * total for k in est)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in est)


def test_file_length_quantiles(lake):
    files = (datasets.distinct_python_files(lake, "content").where("content is not null")
             .select(F.length("content").alias("n")))
    values = sorted(r["n"] for r in files.collect())
    n = len(values)
    for r in estimates.approx_python_file_length_quantiles(lake).collect():
        lo = sum(v < r["n_chars_q"] for v in values)
        hi = sum(v <= r["n_chars_q"] for v in values)
        target = r["quantile"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_filenames(lake):
    names = datasets.python_filenames(lake)
    exact = {(r["year"], r["month"]): r["n"] for r in names.groupBy("year", "month").agg(
        F.count_distinct("filename").alias("n")).collect()}
    est = {(r["year"], r["month"]): r["n_filenames_est"] for r in estimates.approx_distinct_filenames(names).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
