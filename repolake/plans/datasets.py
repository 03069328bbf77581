"""The core datasets, from raw tables to the rows the lake holds.

    repo_languages ─► python_repos ─┐
    repo_commits ───────────────────┴► repo_last_updated ─┐
    repo_files, blob_contents ────────────────────────────┴► repo_file_contents
    repo_file_contents ─► sample_file_contents ─► lake ─► python_filenames, package_imports

Every function takes and returns lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake import settings
from repolake.functions import columns as C
from repolake.operators.lookup import possible_matches
from repolake.sources.lake import lake_rows
from repolake.sources.tables import Sources
from repolake.sources.versioned import pack_paths


def python_repos(languages: DataFrame, language: str = settings.PYTHON_LANGUAGE) -> DataFrame:
    """Repositories whose first listed language is exactly ``language``.

    Case-sensitive; a NULL or empty list does not qualify.  Repeated listings
    stay repeated (the uniqueness check reports them).
    """
    return languages.where(C.first_language("language") == language).select("repo_name")


def commit_repo_times(commits: DataFrame) -> DataFrame:
    """One row per commit and listed repository: (repo_name, time_sec).

    The committer time is projected before the explode, so the scan reads
    only that nested field of the committer struct.
    """
    narrow = commits.select(F.col("committer.time_sec").alias("time_sec"), F.col("repo_name").alias("names"))
    return (narrow.select(F.explode("names").alias("repo_name"), "time_sec")
            .where(F.col("repo_name").isNotNull()))


def repo_last_updated(commits: DataFrame, repos: DataFrame, as_of: _dt.date) -> DataFrame:
    """Date of each listed repository's newest commit, kept when not after ``as_of``.

    The newest time is aggregated first (partial max before the shuffle) and
    converted to a UTC day once per repository; only then is the result
    restricted to ``repos``, so the large side is shuffled already reduced.
    One future-dated commit hides the repository, by design.
    """
    newest = (commit_repo_times(commits)
              .where(F.col("time_sec").isNotNull())
              .groupBy("repo_name").agg(F.max("time_sec").alias("time_sec")))
    dated = (newest.select("repo_name", C.epoch_day("time_sec").alias("last_updated"))
             .where(F.col("last_updated") <= F.lit(as_of)))
    return dated.join(repos, "repo_name", "left_semi")


def recent_repos(dated: DataFrame) -> DataFrame:
    """Dated repositories, newest first then by name, with a 1-based position.

    The position is computed by a distributed sort, not by a single-task window.
    """
    from repolake.operators.ranking import global_rank
    order = [F.col("last_updated").desc(), F.col("repo_name").asc()]
    return global_rank(dated.select("repo_name", "last_updated"), order, "position")


def repo_file_contents(files: DataFrame, contents: DataFrame, dated: DataFrame,
                       ref: str = settings.MASTER_REF, distinct: bool = False, packed: bool = False) -> DataFrame:
    """Every file on ``ref`` of the dated repositories, with content and the
    repository's date.

    Files are reduced first (branch filter, then the join with the dated
    repositories, which also acts as the semi-join); the wide blob table is
    joined last.  A file whose blob is missing is dropped; a blob with NULL
    content or flag is kept.  Repeated file rows stay repeated, unless ``distinct`` removes them,
    which happens before any content is read.  Updates of a stored table do so, often for a few
    repositories, and then files and contents of others aren't shuffled.

    ``packed`` gives one row for all files of a repository that share a content, with a list of their
    paths, as stored file tables have them.
    """
    branch = files.where(F.col("ref") == ref).select("repo_name", "path", "id")
    blobs = contents.select("id", "content", "binary")
    if distinct or packed:
        branch = possible_matches(branch, dated, ["repo_name"])
        blobs = possible_matches(blobs, branch, ["id"])
    if distinct:
        branch = branch.distinct()
    stamped = branch.join(dated.select("repo_name", "last_updated"), "repo_name")
    if packed:
        stamped = pack_paths(stamped)
    with_blob = stamped.join(blobs, "id")
    return with_blob.select(F.col("id").alias("file_id"), "repo_name", "last_updated",
                            "path", "content", "binary")


def sample_file_contents(file_contents: DataFrame, start: _dt.date = settings.WINDOW_START,
                         end: _dt.date = settings.WINDOW_END) -> DataFrame:
    """Rows whose repository date lies in [start, end]; no cap."""
    return file_contents.where(F.col("last_updated").between(F.lit(start), F.lit(end)))


def cap_sample(sample: DataFrame, limit: int = settings.TEST_RUN_ROWS) -> DataFrame:
    """The first ``limit`` rows by (repo_name, path, file_id): a repeatable cap."""
    return sample.orderBy("repo_name", "path", "file_id").limit(limit)


def build_sample(sources: Sources, as_of: _dt.date, start: _dt.date = settings.WINDOW_START,
                 end: _dt.date = settings.WINDOW_END) -> DataFrame:
    """python_repos → repo_last_updated → repo_file_contents → window, as one plan."""
    repos = python_repos(sources.repo_languages)
    dated = repo_last_updated(sources.repo_commits, repos, as_of)
    files = repo_file_contents(sources.repo_files, sources.blob_contents, dated)
    return sample_file_contents(files, start, end)


def build_lake_rows(sources: Sources, as_of: _dt.date) -> DataFrame:
    """The rows the lake holds, computed in one plan without writing."""
    return lake_rows(build_sample(sources, as_of))


def python_files(lake: DataFrame) -> DataFrame:
    """Lake rows of Python files ('.py', case-sensitive; the binary flag is ignored)."""
    return lake.where(C.is_python_path("path"))


def distinct_python_files(lake: DataFrame, *extra: str) -> DataFrame:
    """Python files once per (file_id, repo_name, path); equal keys are equal rows.

    The de-duplication shuffles every ``extra`` column, so derive small values
    (lengths, counts) from ``content`` first rather than passing it here.
    """
    cols = ["file_id", "repo_name", "path", *extra]
    return python_files(lake).select(*cols).dropDuplicates(["file_id", "repo_name", "path"])


def python_filenames(lake: DataFrame) -> DataFrame:
    """Base name of every Python file with its date parts; reads no content."""
    return python_files(lake).select(C.filename("path").alias("filename"), "date", "month", "year")


def import_rows(lake: DataFrame, *keep: str) -> DataFrame:
    """One row per import line of each Python file, with ``keep`` columns.

    The import lines are filtered inside the array before the explode, so
    only import lines become rows and the content column is dropped at once.
    """
    return (python_files(lake).where(F.col("content").isNotNull())
            .select(*keep, F.explode(C.import_lines("content")).alias("line")))


def package_imports(lake: DataFrame) -> DataFrame:
    """One row per import line: line, date parts, import style and package text."""
    return (import_rows(lake, "date", "month", "year")
            .select("line", "date", "month", "year",
                    C.import_type("line").alias("import_type"),
                    C.package_name("line").alias("package_name")))
