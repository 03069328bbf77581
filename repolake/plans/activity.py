"""Analytics over the raw tables: languages, commits, branches and blobs.

These answer questions about the inputs themselves, for example why a
Python repository is missing from the dated table or which blobs are shared
most widely.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.functions import columns as C
from repolake.operators.ranking import count_by, top_k
from repolake.plans.datasets import commit_repo_times


def first_language_counts(languages: DataFrame) -> DataFrame:
    """Listings per first-listed language name, NULL included, case kept."""
    return count_by(languages.select(C.first_language("language").alias("first_language")),
                    ["first_language"], "n_rows")


def language_bytes_totals(languages: DataFrame) -> DataFrame:
    """Distinct repositories and total bytes per language over all list elements."""
    elements = (languages.select("repo_name", F.explode("language").alias("lang"))
                .select("repo_name", F.col("lang.name").alias("language"),
                        F.col("lang.bytes").alias("bytes"))
                .where(F.col("language").isNotNull()))
    return elements.groupBy("language").agg(
        F.count_distinct("repo_name").alias("n_repos"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def _commit_repo_rows(commits: DataFrame) -> DataFrame:
    narrow = commits.select("commit", F.col("committer.time_sec").alias("time_sec"),
                            F.col("repo_name").alias("names"))
    return (narrow.select("commit", "time_sec", F.explode("names").alias("repo_name"))
            .where(F.col("repo_name").isNotNull()))


def commits_per_repo(commits: DataFrame) -> DataFrame:
    """Distinct commits and first and last committer time per repository.

    Repeated deliveries are removed per (repository, commit) first, so the
    distinct count becomes a plain count after a partially aggregated step.
    """
    per_commit = (_commit_repo_rows(commits).groupBy("repo_name", "commit")
                  .agg(F.min("time_sec").alias("tmin"), F.max("time_sec").alias("tmax")))
    return per_commit.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.min("tmin").alias("first_time_sec"), F.max("tmax").alias("last_time_sec"))


def daily_commit_activity(commits: DataFrame, repos: DataFrame, start_sec: int, end_sec: int) -> DataFrame:
    """Per UTC day in [start_sec, end_sec): distinct commits listing a Python
    repository and the distinct Python repositories they list."""
    rows = (_commit_repo_rows(commits)
            .where((F.col("time_sec") >= start_sec) & (F.col("time_sec") < end_sec))
            .join(repos, "repo_name", "left_semi")
            .select(C.epoch_day("time_sec").alias("day"), "commit", "repo_name"))
    return rows.groupBy("day").agg(F.count_distinct("commit").alias("n_commits"),
                                   F.count_distinct("repo_name").alias("n_repos"))


def hidden_future_repos(commits: DataFrame, repos: DataFrame, as_of: _dt.date) -> DataFrame:
    """Python repositories listed by at least one commit dated after ``as_of``."""
    # A repository's newest time is itself a future one if it has any, so only those are read.
    first_later = int(_dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=_dt.timezone.utc).timestamp()) + 86400
    later = commits.where(F.col("committer.time_sec") >= first_later)
    return (_commit_repo_rows(later).join(repos, "repo_name", "left_semi").groupBy("repo_name")
            .agg(F.max("time_sec").alias("max_time_sec"), F.count_distinct("commit").alias("n_future_commits")))


def python_repos_without_commits(commits: DataFrame, repos: DataFrame, dated: DataFrame) -> DataFrame:
    """Python repositories with no dated row, and why: no commit lists them,
    every listing commit lacks a time, or a commit lies in the future."""
    missing = repos.distinct().join(dated, "repo_name", "left_anti")
    listed = (commit_repo_times(commits).join(missing, "repo_name", "left_semi")
              .groupBy("repo_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count("time_sec").alias("n_times")))
    reason = (F.when(F.col("n_rows").isNull(), F.lit("no_commits"))
              .when(F.col("n_times") == 0, F.lit("no_time"))
              .otherwise(F.lit("future")))
    return missing.join(listed, "repo_name", "left").select("repo_name", reason.alias("reason"))


def dangling_file_ids(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct file rows, any branch, whose blob id has no contents row."""
    return (files.select("repo_name", "ref", "path", "id").distinct()
            .join(contents.select("id"), "id", "left_anti")
            .select("repo_name", "ref", "path", "id"))


def shared_blob_reach(files: DataFrame, contents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` blobs referenced by the most repositories.

    Distinct (id, repository, ref, path) rows are grouped per id in two
    partially aggregated steps, so a blob shared by a third of all files
    still arrives at its reducer as one partial row per map partition.
    """
    per_repo = (files.select("id", "repo_name", "ref", "path").distinct()
                .groupBy("id", "repo_name").agg(F.count(F.lit(1)).alias("paths")))
    per_blob = per_repo.groupBy("id").agg(F.count(F.lit(1)).alias("n_repos"),
                                          F.sum("paths").cast("bigint").alias("n_paths"))
    order = [F.col("n_repos").desc(), F.col("n_paths").desc(), F.col("id").asc()]
    top = top_k(per_blob, k, order)
    # Only the k winning ids are looked up; broadcasting them is bounded by k.
    has = (contents.where(F.col("content").isNotNull()).select("id")
           .join(F.broadcast(top.select("id")), "id", "left_semi").distinct()
           .withColumn("has_content", F.lit(True)))
    return (top.join(has, "id", "left")
            .select("rank", "id", "n_repos", "n_paths",
                    F.coalesce(F.col("has_content"), F.lit(False)).alias("has_content")))


def branch_mix(files: DataFrame, repos: DataFrame) -> DataFrame:
    """Distinct file rows of Python repositories, and their repositories, per branch."""
    rows = (files.select("repo_name", "ref", "path", "mode", "id", "symlink_target").distinct()
            .join(repos, "repo_name", "left_semi"))
    per_repo = rows.groupBy("ref", "repo_name").agg(F.count(F.lit(1)).alias("n"))
    return per_repo.groupBy("ref").agg(F.sum("n").cast("bigint").alias("n_files"),
                                       F.count(F.lit(1)).alias("n_repos"))


def fork_families(commits: DataFrame) -> DataFrame:
    """Group repositories that share commits into families.

    Repositories listed in the same commit row are linked; a family is a
    connected component, named by its smallest repository name.
    """
    from repolake.operators.graph import connected_components, star_edges
    lists = commits.select("repo_name").where(F.col("repo_name").isNotNull()).distinct()
    nodes = (lists.select(F.explode("repo_name").alias("node")).where(F.col("node").isNotNull()).distinct())
    labels = connected_components(nodes, star_edges(lists, "repo_name"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("repo_name"), F.col("label").alias("family"), "family_size"))


def first_parent_depth(commits: DataFrame) -> DataFrame:
    """Length of each distinct commit's first-parent history."""
    from repolake.operators.graph import chain_depth
    nodes = (commits.select(F.col("commit").alias("node"), F.get(F.col("parent"), 0).alias("next"))
             .dropDuplicates(["node"]))
    return chain_depth(nodes).select(F.col("node").alias("commit"), "depth")


def monthly_commit_activity(commits: DataFrame, repos: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per UTC month up to ``as_of``: distinct commits listing a Python
    repository and the distinct Python repositories they list; the trend
    behind each repository's last-updated date."""
    day = C.epoch_day("time_sec")
    rows = (_commit_repo_rows(commits).where(F.col("time_sec").isNotNull())
            .join(repos, "repo_name", "left_semi")
            .where(day <= F.lit(as_of))
            .select(F.year(day).cast("bigint").alias("year"), F.month(day).cast("bigint").alias("month"),
                    "commit", "repo_name"))
    return rows.groupBy("year", "month").agg(F.count_distinct("commit").alias("n_commits"),
                                             F.count_distinct("repo_name").alias("n_repos"))
