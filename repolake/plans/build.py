"""The full build: from the four raw tables to a checked, published lake.

Steps, in order:

1. ``python_repos`` is published as a view (no stored rows).
2. ``repo_last_updated`` is stored as a versioned table keyed on repo_name;
   when a stored version exists the load is incremental (high-water mark,
   upsert by key).
3. ``repo_file_contents`` likewise, keyed on (file_id, repo_name, path).
4. ``sample_file_contents`` (the date window, optionally capped) is stored,
   replaced on each run.
5. The 14 quality checks run; any failure stops the build here.  A build can instead set
   the rows aside that break a check: each table is then stored without them, and they
   go to a quarantine table with the check that they broke.
6. The sample is exported as flat Parquet, written as the date-partitioned
   lake, and the lake is registered as a catalog table.

Run it as an application::

    spark-submit -m repolake.plans.build --sources <folder> --root <folder> \
        --as-of 2023-06-01 [--start 2022-01-01 --end 2022-12-31] [--set-aside] [--test-run]

``--catalog`` reads the raw tables by their catalog names instead of ``--sources``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from repolake import schemas, settings
from repolake.operators import incremental, quality
from repolake.plans import datasets
from repolake.sources import lake as lake_io
from repolake.sources.tables import SourcePaths, Sources
from repolake.sources.versioned import ConflictError, VersionedTable, unpack_paths


@dataclass(frozen=True)
class BuildLayout:
    """Where the build keeps its stored tables and outputs."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def repo_last_updated(self) -> str:
        return self._at("repo_last_updated")

    @property
    def repo_file_contents(self) -> str:
        return self._at("repo_file_contents")

    @property
    def sample_file_contents(self) -> str:
        return self._at("sample_file_contents")

    @property
    def export(self) -> str:
        return self._at("export")

    @property
    def lake(self) -> str:
        return self._at("lake")

    @property
    def quarantine(self) -> str:
        return self._at("quarantine")


def dated_store(spark: SparkSession, layout: BuildLayout) -> VersionedTable:
    return VersionedTable(spark, layout.repo_last_updated, schemas.REPO_LAST_UPDATED, bucket_by="repo_name",
                          buckets=settings.DATE_TABLE_BUCKETS)


def files_store(spark: SparkSession, layout: BuildLayout) -> VersionedTable:
    """The file table, in buckets of repositories: a load rewrites those whose repositories changed."""
    return VersionedTable(spark, layout.repo_file_contents, schemas.FILE_CONTENTS, bucket_by="repo_name",
                          buckets=settings.FILE_TABLE_BUCKETS)


def sample_store(spark: SparkSession, layout: BuildLayout) -> VersionedTable:
    return VersionedTable(spark, layout.sample_file_contents, schemas.FILE_CONTENTS)


class Quarantine:
    """Takes the rows out of each table that break a check, and keeps them for one table of their own."""

    def __init__(self) -> None:
        self.broken: dict[str, DataFrame] = {}

    def screen(self, df: DataFrame, model: str) -> DataFrame:
        kept, self.broken[model] = quality.set_aside(df, model)
        return kept

    def write(self, spark: SparkSession, layout: BuildLayout) -> None:
        store = VersionedTable(spark, layout.quarantine, schemas.QUARANTINE)
        store.write(reduce(DataFrame.unionByName, self.broken.values()))


def unscreened(df: DataFrame, model: str) -> DataFrame:
    """Keep every row."""
    return df


def load_keyed(store: VersionedTable, rows: Callable[[DataFrame | None], DataFrame], keys: list[str],
               unique_keys: bool, attempts: int = 3) -> DataFrame:
    """Store the first version of a table, or merge newer rows into the stored one.

    ``rows`` gives what to store: everything for None, or what is newer than the stored table.
    Newer rows are checkpointed to the shared checkpoint folder once, so that checking, routing
    and merging them do not compute them again.  Only the buckets that they fall into are read and
    rewritten.  If another writer commits meanwhile, the load starts again from that version.
    Returns the current table.
    """
    for attempt in range(1, attempts + 1):
        base = store.current_version()
        try:
            if base is None:
                store.write(rows(None), base=0)
            else:
                delta = rows(store.read(base)).select(*store.schema.fieldNames()).checkpoint()
                incremental.check_delta_keys(unpack_paths(delta), keys, unique=unique_keys)
                touched = store.buckets_of(delta)
                stored, stay = store.read_for_update(base, touched, delta, keys)
                store.write(incremental.upsert_by_key(stored, delta, keys), base=base, buckets=touched, stay=stay)
            return store.read()
        except ConflictError:
            if attempt == attempts:
                raise
    raise ValueError("attempts must be at least 1")


def load_repo_last_updated(spark: SparkSession, sources: Sources, repos: DataFrame, as_of: _dt.date,
                           layout: BuildLayout, screen: Callable[[DataFrame, str], DataFrame] = unscreened) -> DataFrame:
    """Load the dated table: full on the first run, incremental (mark and upsert by repo_name) after."""
    full = datasets.repo_last_updated(sources.repo_commits, repos, as_of)
    return load_keyed(dated_store(spark, layout),
                      lambda stored: screen(incremental.newer_than_mark(full, stored), "repo_last_updated"),
                      ["repo_name"], unique_keys=True)


def load_repo_file_contents(spark: SparkSession, sources: Sources, dated: DataFrame, layout: BuildLayout,
                            screen: Callable[[DataFrame, str], DataFrame] = unscreened) -> DataFrame:
    """Load the file table against ``dated``: full first, then by mark and (file_id, repo_name, path) upsert.

    Later loads only look up the files of repositories with a newer date, each once.
    """
    def rows(stored: DataFrame | None) -> DataFrame:
        dates = incremental.newer_than_mark(dated, stored)
        return screen(datasets.repo_file_contents(sources.repo_files, sources.blob_contents, dates,
                                                  distinct=stored is not None,
                                                  packed=screen is unscreened), "repo_file_contents")
    return load_keyed(files_store(spark, layout), rows, ["file_id", "repo_name", "path"], unique_keys=False)


@dataclass
class BuildResult:
    """The check rows of a build and whether all of them passed."""
    checks: list
    passed: bool


def full_build(spark: SparkSession, sources: Sources | SourcePaths | str, root: str, as_of: _dt.date,
               test_run: bool = False, table_name: str = settings.LAKE_TABLE, start: _dt.date = settings.WINDOW_START,
               end: _dt.date = settings.WINDOW_END, set_aside: bool = False) -> BuildResult:
    """Run every step; stop after the checks if any fails.

    The sample and the lake hold repositories dated from ``start`` to ``end``.  With ``set_aside``, rows that
    break a check go to the quarantine table, and everything after is built without them.
    """
    layout = BuildLayout(root)
    quarantine = Quarantine()
    screen = quarantine.screen if set_aside else unscreened
    src = sources if isinstance(sources, Sources) else Sources.read(spark, sources)
    repos = screen(datasets.python_repos(src.repo_languages), "python_repos")
    repos.createOrReplaceTempView("python_repos")
    dated = load_repo_last_updated(spark, src, repos, as_of, layout, screen)
    files = load_repo_file_contents(spark, src, dated, layout, screen)
    sample = screen(datasets.sample_file_contents(files, start, end), "sample_file_contents")
    if test_run:
        sample = datasets.cap_sample(sample)
    store = sample_store(spark, layout)
    store.write(sample)
    sample = store.read()
    if set_aside:
        quarantine.write(spark, layout)
    checks = quality.run_checks({"python_repos": repos, "repo_last_updated": dated,
                                 "repo_file_contents": files, "sample_file_contents": sample})
    try:
        rows = quality.enforce(checks)
    except quality.QualityCheckError as failure:
        return BuildResult(failure.results, passed=False)
    lake_io.export_parquet(spark, sample, layout.export)
    lake_io.write_lake(spark, sample, layout.lake)
    lake_io.register_lake_table(spark, layout.lake, table_name)
    return BuildResult(rows, passed=True)


def check_frame(spark: SparkSession, result: BuildResult) -> DataFrame:
    """The (14) check rows of a build as a DataFrame."""
    return spark.createDataFrame([tuple(r) for r in result.checks], schemas.CHECK_RESULTS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--sources", help="folder with the four raw tables")
    source.add_argument("--catalog", action="store_true", help="read the raw tables " + ", ".join(settings.CATALOG_TABLES.values()))
    parser.add_argument("--root", required=True, help="shared folder for stored tables and the lake")
    parser.add_argument("--as-of", default=_dt.datetime.now(_dt.timezone.utc).date().isoformat())
    parser.add_argument("--start", type=_dt.date.fromisoformat, default=settings.WINDOW_START)
    parser.add_argument("--end", type=_dt.date.fromisoformat, default=settings.WINDOW_END)
    parser.add_argument("--set-aside", action="store_true", help="put rows that break a check into quarantine")
    parser.add_argument("--test-run", action="store_true")
    parser.add_argument("--table", default=settings.LAKE_TABLE)
    args = parser.parse_args(argv)
    from repolake.session import build_session
    spark = build_session("repolake-build")
    sources = Sources.from_catalog(spark) if args.catalog else args.sources
    result = full_build(spark, sources, args.root, _dt.date.fromisoformat(args.as_of), test_run=args.test_run,
                        table_name=args.table, start=args.start, end=args.end, set_aside=args.set_aside)
    for row in result.checks:
        print(f"{row['model']}.{row['column_name']} {row['rule']}: {row['failures']}")
    return 0 if result.passed else 1


if __name__ == "__main__":
    sys.exit(main())
