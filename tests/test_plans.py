"""Physical plans: filters reach the scan, unneeded columns are not read,
and no Python UDF appears in the build or the reports."""

import datetime as dt

import pytest

from repolake.plans import datasets, jobs, reports
from repolake.sources import lake as lake_io
from repolake.sources.tables import Sources
from tests.conftest import data_dir

AS_OF = dt.date(2023, 6, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def written_lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    lake_io.write_lake(spark, datasets.build_sample(Sources.read(spark, data_dir("sf0.001")), AS_OF), root)
    return root


def test_filenames_never_read_content(spark, written_lake):
    df = datasets.python_filenames(lake_io.read_lake(spark, written_lake))
    p = plan(df)
    assert "EndsWith(path,.py)" in p.replace(" ", "")
    scan = [line for line in p.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert scan and all("content" not in line for line in scan)


def test_month_slice_prunes_partitions(spark, written_lake):
    imports = datasets.package_imports(lake_io.read_lake(spark, written_lake))
    p = plan(reports.report_slice_top_packages(imports, 2022, 3))
    assert "PartitionFilters: [isnotnull(year" in p and "(month#" in p


def test_build_filters_reach_the_source_scans(spark):
    src = Sources.read(spark, data_dir("sf0.001"))
    p = plan(datasets.build_sample(src, AS_OF))
    assert "EqualTo(ref,refs/heads/master)" in p.replace(" ", "")
    assert "committer:struct<time_sec:bigint>" in p


def test_no_python_udfs_in_jobs(spark):
    root = data_dir("sf0.001")
    for name in ["top_packages", "package_repo_reach", "phrase_count", "files_per_extension",
                 "top_third_party_packages", "import_lines_per_file", "python_lines_per_repo"]:
        p = plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


READ_ONLY_JOBS = [
    "python_repos", "sample_file_contents_test_run", "python_filenames", "package_imports",
    "repo_count", "files_by_type", "import_count", "import_style_share", "phrase_count",
    "top_filenames", "top_packages", "top_third_party_packages", "files_per_repo", "high_water_mark",
    "report_slice_top_packages", "first_language_counts", "language_bytes_totals", "commits_per_repo",
    "daily_commit_activity", "hidden_future_repos", "python_repos_without_commits", "dangling_file_ids",
    "files_per_extension", "binary_share_per_repo", "import_lines_per_file", "relative_import_share",
    "package_repo_reach", "top_packages_per_month", "top_filenames_per_month", "import_style_by_month",
    "package_first_month", "repo_top_package", "shared_blob_reach", "phrase_files",
    "largest_python_files", "python_lines_per_repo", "branch_mix", "approx_distinct_repos_per_package",
    "approx_python_file_length_quantiles", "approx_distinct_filenames", "monthly_lake_summary",
    "top_modules_by_repo_reach", "top_import_aliases", "top_package_pairs", "monthly_commit_activity",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_pairwise_or_row_python_operators(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
        assert op not in p, (name, op)
