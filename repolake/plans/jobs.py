"""Runnable jobs: each takes a session and the folder holding the four raw
tables and returns the job's result as a DataFrame.

Jobs over the lake compute the lake's rows from the raw tables in the same
plan (exactly what the published lake holds), so a report needs no prior
write.  Jobs that store a table, an export or the lake keep it under the shared folder
named by ``spark.checkpoint.dir``, in a place of its own for each folder of raw tables.  The next
run finds it there and replaces it.  All jobs use the standard build
parameters: as_of 2023-06-01 and the first quarter of 2022.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake import schemas, settings
from repolake.functions import columns
from repolake.operators import quality
from repolake.plans import activity, build, contributors, datasets, history, reports, search
from repolake.session import checkpoint_root, scratch_dir
from repolake.sources import lake as lake_io
from repolake.sources.tables import Sources

AS_OF = settings.STANDARD_AS_OF
# Unix seconds of the first instant of 2022-01-01 and of 2022-04-01 (UTC).
Q1_2022_START_SEC = 1640995200
Q1_2022_END_SEC = 1648771200


def _sources(spark: SparkSession, root: str) -> Sources:
    checkpoint_root(spark)
    return Sources.read(spark, root)


def _repos(src: Sources) -> DataFrame:
    return datasets.python_repos(src.repo_languages)


def _dated(src: Sources, as_of: _dt.date = AS_OF) -> DataFrame:
    return datasets.repo_last_updated(src.repo_commits, _repos(src), as_of)


def _file_contents(src: Sources) -> DataFrame:
    return datasets.repo_file_contents(src.repo_files, src.blob_contents, _dated(src))


def _sample(src: Sources) -> DataFrame:
    return datasets.sample_file_contents(_file_contents(src))


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return datasets.build_lake_rows(_sources(spark, root), AS_OF)


def _imports(spark: SparkSession, root: str) -> DataFrame:
    return datasets.package_imports(_lake(spark, root))


def _filenames(spark: SparkSession, root: str) -> DataFrame:
    return datasets.python_filenames(_lake(spark, root))


def stored_tables(spark: SparkSession, root: str) -> build.BuildLayout:
    """Where the jobs keep what they store for this folder of raw tables."""
    place = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return build.BuildLayout(f"{checkpoint_root(spark)}/repolake/stored/{place}")


def _written_lake(spark: SparkSession, root: str) -> str:
    """Write the standard lake in place of the one before it; return its folder."""
    folder = stored_tables(spark, root).lake
    lake_io.write_lake(spark, _sample(_sources(spark, root)), folder)
    return folder


# Core datasets --------------------------------------------------------------

def python_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories listing Python first, published as the ``python_repos`` view."""
    repos = _repos(_sources(spark, root))
    repos.createOrReplaceTempView("python_repos")
    return spark.table("python_repos")


def repo_last_updated(spark: SparkSession, root: str) -> DataFrame:
    """Newest commit day per Python repository, stored for later loads."""
    store = build.dated_store(spark, stored_tables(spark, root))
    store.write(_dated(_sources(spark, root)))
    return store.read()


def repo_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Master-branch files of the dated repositories, stored for later loads."""
    store = build.files_store(spark, stored_tables(spark, root))
    store.write(_file_contents(_sources(spark, root)))
    return store.read()


def sample_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Files of repositories last updated in the first quarter of 2022."""
    store = build.sample_store(spark, stored_tables(spark, root))
    store.write(_sample(_sources(spark, root)))
    return store.read()


def sample_file_contents_test_run(spark: SparkSession, root: str) -> DataFrame:
    """The quarter sample capped at 1,000 rows in (repo_name, path, file_id) order."""
    return datasets.cap_sample(_sample(_sources(spark, root)))


def export_sample_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Export the sample as flat Parquet in place of the export before it, and read it back."""
    return lake_io.export_parquet(spark, _sample(_sources(spark, root)), stored_tables(spark, root).export)


def date_partitioned_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write the sample as the year/month/day lake and read it back."""
    return lake_io.read_lake(spark, _written_lake(spark, root))


def register_lake_table(spark: SparkSession, root: str) -> DataFrame:
    """Register the lake as a catalog table, replacing any earlier one, and read it."""
    return lake_io.register_lake_table(spark, _written_lake(spark, root), settings.LAKE_TABLE)


def python_filenames(spark: SparkSession, root: str) -> DataFrame:
    """Base name and date parts of every Python file in the lake."""
    return _filenames(spark, root)


def package_imports(spark: SparkSession, root: str) -> DataFrame:
    """Every import line of the lake's Python files, with style and package text."""
    return _imports(spark, root)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The 14 declared checks on the full builds."""
    src = _sources(spark, root)
    repos = _repos(src)
    dated = repo_last_updated(spark, root)
    # No check looks at contents, and both file tables are checked on one join.
    files = datasets.repo_file_contents(src.repo_files, src.blob_contents, dated).drop("content").checkpoint()
    return quality.run_checks({"python_repos": repos, "repo_last_updated": dated,
                               "repo_file_contents": files,
                               "sample_file_contents": datasets.sample_file_contents(files)})


def full_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, check, export, write and register everything; return the checks."""
    result = build.full_build(spark, root, scratch_dir(spark, "build"), AS_OF)
    return build.check_frame(spark, result)


def rerun_full_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole build twice on the same folder; return the lake after the second run."""
    folder = scratch_dir(spark, "build")
    build.full_build(spark, root, folder, AS_OF)
    second = build.full_build(spark, root, folder, AS_OF)
    layout = build.BuildLayout(folder)
    if not second.passed and not lake_io.lake_table(spark, layout.lake).exists():
        return spark.createDataFrame([], schemas.LAKE)
    return lake_io.read_lake(spark, layout.lake)


# Reports over the lake -------------------------------------------------------

def repo_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct repositories in the lake, of any file type."""
    return reports.repo_count(_lake(spark, root))


def files_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows that are Python files ('.py') versus all others."""
    return reports.files_by_type(_lake(spark, root))


def import_count(spark: SparkSession, root: str) -> DataFrame:
    """Total import lines in the lake's Python files."""
    return reports.import_count(_imports(spark, root))


def import_style_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of 'import' versus 'from' lines."""
    return reports.import_style_share(_imports(spark, root))


def phrase_count(spark: SparkSession, root: str) -> DataFrame:
    """Python files containing 'This should never happen', and all its occurrences."""
    return reports.phrase_count(_lake(spark, root))


def top_filenames(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent Python file names."""
    return reports.top_filenames(_filenames(spark, root))


def top_packages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent package texts of import lines."""
    return reports.top_packages(_imports(spark, root))


def top_third_party_packages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most imported root modules outside the standard library."""
    return reports.top_third_party_packages(_imports(spark, root))


def files_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows per repository."""
    return reports.files_per_repo(_lake(spark, root))


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Day folders of the written lake with their rows and data files."""
    return lake_io.partition_inventory(lake_io.read_lake(spark, _written_lake(spark, root)))


def recent_repos(spark: SparkSession, root: str) -> DataFrame:
    """Dated Python repositories, newest first, with their position."""
    return datasets.recent_repos(_dated(_sources(spark, root)))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Mark of each stored incremental table, here over the full builds."""
    src = _sources(spark, root)
    dated = _dated(src)
    files = datasets.repo_file_contents(src.repo_files, src.blob_contents, dated)
    marks = [dated.agg(F.lit("repo_last_updated").alias("table_name"), F.max("last_updated").alias("mark")),
             files.agg(F.lit("repo_file_contents").alias("table_name"), F.max("last_updated").alias("mark"))]
    return marks[0].unionByName(marks[1])


def read_lake_day(spark: SparkSession, root: str) -> DataFrame:
    """The lake's 2022-03-01 folder read on its own."""
    return lake_io.read_lake_day(spark, _written_lake(spark, root), 2022, 3, 1)


def read_part_file(spark: SparkSession, root: str) -> DataFrame:
    """The first data file (by path) of the written lake, read on its own."""
    lake = lake_io.read_lake(spark, _written_lake(spark, root))
    first = lake_io.lake_data_files(lake).agg(F.min("file_path")).first()[0]
    if first is None:
        return spark.createDataFrame([], schemas.LAKE_DATA)
    return lake_io.read_part_file(spark, first)


def report_slice_top_packages(spark: SparkSession, root: str) -> DataFrame:
    """Top ten package texts of March 2022, as a dashboard month filter gives."""
    return reports.report_slice_top_packages(_imports(spark, root), 2022, 3)


def first_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repository listings per first-listed language (NULL included)."""
    return activity.first_language_counts(_sources(spark, root).repo_languages)


def language_bytes_totals(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and total bytes per language over all listings."""
    return activity.language_bytes_totals(_sources(spark, root).repo_languages)


def commits_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits and first and last committer time per repository."""
    return activity.commits_per_repo(_sources(spark, root).repo_commits)


def daily_commit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day of Q1 2022: distinct commits touching Python repositories and those repositories."""
    src = _sources(spark, root)
    return activity.daily_commit_activity(src.repo_commits, _repos(src), Q1_2022_START_SEC, Q1_2022_END_SEC)


def hidden_future_repos(spark: SparkSession, root: str) -> DataFrame:
    """Python repositories that a commit dated after as_of hides from the dated table."""
    src = _sources(spark, root)
    return activity.hidden_future_repos(src.repo_commits, _repos(src), AS_OF)


def python_repos_without_commits(spark: SparkSession, root: str) -> DataFrame:
    """Python repositories without a date, with the reason (no commits, no time, future)."""
    src = _sources(spark, root)
    return activity.python_repos_without_commits(src.repo_commits, _repos(src), _dated(src))


def dangling_file_ids(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose blob id has no contents row (the rows the blob join drops)."""
    src = _sources(spark, root)
    return activity.dangling_file_ids(src.repo_files, src.blob_contents)


def files_per_extension(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows per file-name extension."""
    return reports.files_per_extension(_lake(spark, root))


def binary_share_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Rows, binary rows and their share per repository."""
    return reports.binary_share_per_repo(_lake(spark, root))


def import_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Import lines in each distinct Python file."""
    return reports.import_lines_per_file(_lake(spark, root))


def relative_import_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of 'from' lines importing relative modules."""
    return reports.relative_import_share(_imports(spark, root))


def package_repo_reach(spark: SparkSession, root: str) -> DataFrame:
    """Import lines and importing repositories per package text."""
    return reports.package_repo_reach(_lake(spark, root))


def top_packages_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent package texts of each month."""
    return reports.top_packages_per_month(_imports(spark, root))


def top_filenames_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent Python file names of each month."""
    return reports.top_filenames_per_month(_filenames(spark, root))


def import_style_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Import style counts and shares per month."""
    return reports.import_style_by_month(_imports(spark, root))


def package_first_month(spark: SparkSession, root: str) -> DataFrame:
    """Earliest month of each package text and its lines that month."""
    return reports.package_first_month(_imports(spark, root))


def repo_top_package(spark: SparkSession, root: str) -> DataFrame:
    """The most imported package text of each repository."""
    return reports.repo_top_package(_lake(spark, root))


def shared_blob_reach(spark: SparkSession, root: str) -> DataFrame:
    """The twenty blobs referenced by the most repositories."""
    src = _sources(spark, root)
    return activity.shared_blob_reach(src.repo_files, src.blob_contents)


def phrase_files(spark: SparkSession, root: str) -> DataFrame:
    """Distinct Python files containing 'This should never happen', with occurrence counts."""
    return reports.phrase_files(_lake(spark, root))


def largest_python_files(spark: SparkSession, root: str) -> DataFrame:
    """The twenty longest distinct Python files."""
    return reports.largest_python_files(_lake(spark, root))


def python_lines_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Distinct Python files and their lines of text per repository."""
    return reports.python_lines_per_repo(_lake(spark, root))


def lake_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare the written lake with the sample it was written from."""
    sample = _sample(_sources(spark, root))
    folder = scratch_dir(spark, "lake")
    lake_io.write_lake(spark, sample, folder)
    return reports.lake_roundtrip_check(sample, lake_io.read_lake(spark, folder))


def compact_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake, compact it to one file per day folder, read it back."""
    folder = _written_lake(spark, root)
    lake_io.compact_lake(spark, folder)
    return lake_io.read_lake(spark, folder)


def branch_mix(spark: SparkSession, root: str) -> DataFrame:
    """Files and repositories per branch among Python repositories."""
    src = _sources(spark, root)
    return activity.branch_mix(src.repo_files, _repos(src))


def fork_families(spark: SparkSession, root: str) -> DataFrame:
    """Families of repositories connected by shared commits."""
    return activity.fork_families(_sources(spark, root).repo_commits)


def first_parent_depth(spark: SparkSession, root: str) -> DataFrame:
    """Length of each distinct commit's first-parent history."""
    return activity.first_parent_depth(_sources(spark, root).repo_commits)


def approx_distinct_repos_per_package(spark: SparkSession, root: str) -> DataFrame:
    """Estimated importing repositories per package text (HyperLogLog)."""
    from repolake.plans import estimates
    return estimates.approx_distinct_repos_per_package(_lake(spark, root))


def approx_top_packages(spark: SparkSession, root: str) -> DataFrame:
    """Package texts holding at least 0.75% of import lines, with estimated counts."""
    from repolake.plans import estimates
    return estimates.approx_top_packages(_imports(spark, root))


def approx_python_file_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Python file length."""
    from repolake.plans import estimates
    return estimates.approx_python_file_length_quantiles(_lake(spark, root))


def approx_distinct_filenames(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct Python file names per month."""
    from repolake.plans import estimates
    return estimates.approx_distinct_filenames(_filenames(spark, root))


def python_repo_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of whether a repository lists Python first."""
    from repolake.plans import classifier
    src = _sources(spark, root)
    return classifier.python_repo_classifier(src.repo_languages, src.repo_files)


def stream_package_counts(spark: SparkSession, root: str) -> DataFrame:
    """Import counts per package text from the lake's files read as a stream.

    The query runs twice on the same checkpoint; the second run finds no new
    files, so nothing is counted twice.
    """
    from repolake.streaming import files as stream_files
    folder = _written_lake(spark, root)
    version = lake_io.lake_table(spark, folder).current_path()
    work = scratch_dir(spark, "stream-packages")
    for _ in range(2):
        stream = stream_files.read_lake_stream(spark, version)
        stream_files.start_package_counts(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return stream_files.read_package_counts(spark, f"{work}/table")


def monthly_lake_summary(spark: SparkSession, root: str) -> DataFrame:
    """Repositories, files, Python files and import lines per month of the lake."""
    return reports.monthly_lake_summary(_lake(spark, root))


def top_modules_by_repo_reach(spark: SparkSession, root: str) -> DataFrame:
    """Root modules imported by the most repositories."""
    return reports.top_modules_by_repo_reach(_lake(spark, root))


def top_import_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The most common names modules are imported under ('import numpy as np')."""
    return reports.top_import_aliases(_imports(spark, root))


def top_package_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Files importing both of a pair, for pairs found in at least 1% of the Python files."""
    return reports.top_package_pairs(_lake(spark, root))


def monthly_commit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Commits and active Python repositories per month, up to as_of."""
    src = _sources(spark, root)
    return activity.monthly_commit_activity(src.repo_commits, _repos(src), AS_OF)


# Repository dates over time, contributors and modules --------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.COMMIT_FEED).parquet(f"{root.rstrip('/')}/commit_feed.parquet")


def repo_date_history(spark: SparkSession, root: str) -> DataFrame:
    """Every date a repository had, with the loads between which it held."""
    return history.repo_date_history(_feed(spark, root), _repos(_sources(spark, root)))


def scheduled_load_drift(spark: SparkSession, root: str) -> DataFrame:
    """Repository dates that all incremental loads left behind, beside those of a full rebuild."""
    return history.scheduled_load_drift(_feed(spark, root), _repos(_sources(spark, root)))


def repo_bus_factor(spark: SparkSession, root: str) -> DataFrame:
    """Commits, authors and the fewest authors who wrote half of each Python repository."""
    src = _sources(spark, root)
    return contributors.repo_bus_factor(src.repo_commits, _repos(src))


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Newcomers to Python repositories who still contribute in later months."""
    src = _sources(spark, root)
    return contributors.contributor_retention(src.repo_commits, _repos(src), AS_OF)


def package_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """The fifty pairs of package texts that most Python files import together."""
    return reports.package_cooccurrence(_lake(spark, root))


def module_use_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Modules by the repositories that import them, last updated in Q1 2022 and in the quarter before."""
    files = _file_contents(_sources(spark, root))
    return reports.module_use_by_quarter(
        datasets.sample_file_contents(files, _dt.date(2021, 10, 1), _dt.date(2021, 12, 31)),
        datasets.sample_file_contents(files))


def code_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Words of the lake's Python files with their positions, stored so that a lookup reads a small part."""
    src = _sources(spark, root)
    window = datasets.sample_file_contents(_dated(src))
    named = src.repo_files.where((F.col("ref") == settings.MASTER_REF) & columns.is_python_path("path"))
    wanted = named.join(window, "repo_name", "left_semi").select("id").distinct()
    bodies = src.blob_contents.join(wanted, "id", "left_semi").select(F.col("id").alias("file_id"), "content")
    table = search.index_table(spark, f"{stored_tables(spark, root).root}/search_index")
    table.write(search.term_positions(bodies))
    return table.read()
