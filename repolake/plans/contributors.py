"""Who writes the Python repositories, and for how long."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.functions import columns as C


def repo_bus_factor(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """How much each repository depends on few people.

    Each commit counts once for every repository that it lists; authors are told apart by
    their email.  ``bus_factor`` is the smallest number of authors who wrote at least half of the
    commits, and ``top_share`` the share of the busiest.

    Authors with equally many commits form one row, so a repository has few rows to
    sort however many authors it has: with n of them, its authors wrote at least n * (n + 1) / 2 commits.
    """
    authored = (commits.select("commit", F.col("author.email").alias("email"), F.array_distinct("repo_name").alias("names"))
                .where(F.col("email").isNotNull()).dropDuplicates(["commit"]))
    per_author = (authored.select("email", F.explode("names").alias("repo_name")).join(repos, "repo_name", "left_semi")
                  .groupBy("repo_name", "email").agg(F.count(F.lit(1)).alias("n")))
    steps = per_author.groupBy("repo_name", "n").agg(F.count(F.lit(1)).alias("authors"))
    busiest_first = Window.partitionBy("repo_name").orderBy(F.desc("n"))
    before = busiest_first.rowsBetween(Window.unboundedPreceding, -1)
    written = F.col("n") * F.col("authors")
    rows = steps.select(
        "repo_name", "n", "authors", F.sum(written).over(Window.partitionBy("repo_name")).alias("n_commits"),
        F.coalesce(F.sum(written).over(before), F.lit(0)).alias("commits_before"),
        F.coalesce(F.sum("authors").over(before), F.lit(0)).alias("authors_before"))
    # Authors of this step who are needed to reach half of all commits.
    missing = F.expr("(n_commits - 2 * commits_before + 2 * n - 1) div (2 * n)")
    return rows.groupBy("repo_name").agg(
        F.first("n_commits").alias("n_commits"), F.sum("authors").alias("n_authors"),
        F.min(F.when(missing <= F.col("authors"), F.col("authors_before") + F.greatest(missing, F.lit(0)))).alias("bus_factor"),
        (F.max("n") / F.first("n_commits")).alias("top_share"))


def contributor_retention(commits: DataFrame, repos: DataFrame, as_of: _dt.date) -> DataFrame:
    """How many newcomers still contribute in the months after their first commit.

    A contributor is an author's email, and a cohort all whose first commit to any of the
    repositories falls in the same month.  Times of 0 or less, or after ``as_of``, are clock errors
    and don't count.
    """
    day = C.epoch_day("author.time_sec")
    dated = (commits.where((F.col("author.time_sec") > 0) & (day <= F.lit(as_of)) & F.col("author.email").isNotNull())
             .select(F.col("author.email").alias("email"), F.trunc(day, "month").alias("month"), F.explode("repo_name").alias("repo_name"))
             .join(repos, "repo_name", "left_semi"))
    # At most one value per calendar month gathers for a contributor.
    active = dated.groupBy("email").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    later = lambda month: (F.year(month) * 12 + F.month(month)).cast("bigint")
    counts = (active.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", (later("month") - later("cohort_month")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("n_active").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_later", "cohort_size", "n_active",
                    (F.col("n_active") / F.col("cohort_size")).alias("share")))
