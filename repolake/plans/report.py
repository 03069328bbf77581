"""Run one report over a published lake and write its rows as Parquet.

    python -m repolake.plans.report --lake /shared/repolake/lake \
        --report top_packages --out /shared/reports/top_packages

The lake is read with its declared schema, so filters on year, month and
date prune day folders.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from repolake.plans import datasets, estimates, reports
from repolake.sources import lake as lake_io

# Reports over the lake rows, over import lines and over Python file names.
ON_LAKE = {
    "repo_count": reports.repo_count, "files_by_type": reports.files_by_type,
    "files_per_repo": reports.files_per_repo, "files_per_extension": reports.files_per_extension,
    "binary_share_per_repo": reports.binary_share_per_repo, "phrase_count": reports.phrase_count,
    "phrase_files": reports.phrase_files, "import_lines_per_file": reports.import_lines_per_file,
    "package_repo_reach": reports.package_repo_reach, "repo_top_package": reports.repo_top_package,
    "largest_python_files": reports.largest_python_files,
    "python_lines_per_repo": reports.python_lines_per_repo,
    "monthly_lake_summary": reports.monthly_lake_summary,
    "top_modules_by_repo_reach": reports.top_modules_by_repo_reach,
    "top_package_pairs": reports.top_package_pairs,
    "partition_inventory": lake_io.partition_inventory,
    "approx_distinct_repos_per_package": estimates.approx_distinct_repos_per_package,
    "approx_python_file_length_quantiles": estimates.approx_python_file_length_quantiles,
}
ON_IMPORTS = {
    "import_count": reports.import_count, "import_style_share": reports.import_style_share,
    "import_style_by_month": reports.import_style_by_month,
    "relative_import_share": reports.relative_import_share, "top_packages": reports.top_packages,
    "top_third_party_packages": reports.top_third_party_packages,
    "top_packages_per_month": reports.top_packages_per_month,
    "package_first_month": reports.package_first_month,
    "approx_top_packages": estimates.approx_top_packages,
    "top_import_aliases": reports.top_import_aliases,
}
ON_FILENAMES = {
    "top_filenames": reports.top_filenames, "top_filenames_per_month": reports.top_filenames_per_month,
    "approx_distinct_filenames": estimates.approx_distinct_filenames,
}
REPORTS = sorted({**ON_LAKE, **ON_IMPORTS, **ON_FILENAMES})


def run_report(lake: DataFrame, name: str) -> DataFrame:
    """The named report over a lake DataFrame."""
    if name in ON_LAKE:
        return ON_LAKE[name](lake)
    if name in ON_IMPORTS:
        return ON_IMPORTS[name](datasets.package_imports(lake))
    if name in ON_FILENAMES:
        return ON_FILENAMES[name](datasets.python_filenames(lake))
    raise KeyError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a report over the published lake.")
    parser.add_argument("--lake", required=True)
    parser.add_argument("--report", required=True, choices=REPORTS)
    parser.add_argument("--out", help="Parquet folder for the rows; printed when absent")
    parser.add_argument("--year", type=int)
    parser.add_argument("--month", type=int)
    parser.add_argument("--day", type=int, help="day of month (the lake's date column)")
    args = parser.parse_args(argv)
    from pyspark.sql import functions as F
    from repolake.session import build_session
    spark = build_session("repolake-report")
    lake = lake_io.read_lake(spark, args.lake)
    if args.year is not None:
        lake = lake.where(F.col("year") == args.year)
    if args.month is not None:
        lake = lake.where(F.col("month") == args.month)
    if args.day is not None:
        lake = lake.where(F.col("date") == args.day)
    result = run_report(lake, args.report)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
