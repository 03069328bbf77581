"""Repository dates over all loads of a commit feed, and how far incremental loads drift.

A load brings commits, and dates every repository by its newest commit so far.  So a
date only changes when a newer commit arrives, or when a date that lay in the future is
reached.  Both jobs work on these changes instead of repeating every load: the number of
Spark jobs doesn't depend on the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.functions import columns as C


def repo_date_history(feed: DataFrame, repos: DataFrame) -> DataFrame:
    """One row per repository and unbroken run of loads that give it the same date.

    ``feed`` has delivered_sec (the load), committer and repo_name.  A load sees
    all commits delivered so far, and hides repositories whose newest commit is dated after
    its own day.  ``valid_from`` is the run's first load and ``valid_to`` the first load after
    it, NULL if the run goes on.  The rows valid at any load are the dates it gives.
    """
    newest = (feed.select("delivered_sec", F.col("committer.time_sec").alias("time_sec"), F.explode("repo_name").alias("repo_name"))
              .where(F.col("time_sec").isNotNull() & F.col("repo_name").isNotNull())
              .groupBy("repo_name", "delivered_sec").agg(F.max("time_sec").alias("time_sec"))
              .join(repos, "repo_name", "left_semi"))
    # A repository has one row per load at most, so these windows stay small.
    by_load = Window.partitionBy("repo_name").orderBy("delivered_sec")
    dated = newest.select("repo_name", "delivered_sec", C.epoch_day(F.max("time_sec").over(by_load)).alias("last_updated"))
    fresh = F.lag("delivered_sec").over(by_load).isNull() | ~F.col("last_updated").eqNullSafe(F.lag("last_updated").over(by_load))
    changes = (dated.withColumn("fresh", fresh).where("fresh")
               .withColumn("valid_to", F.lead("delivered_sec").over(by_load)))
    # One number per load; a date that lies ahead is looked up among them.
    loads = feed.agg(F.sort_array(F.collect_set("delivered_sec"))).scalar()
    reached = F.get(F.filter("loads", lambda load: (load >= F.col("delivered_sec")) & (C.epoch_day(load) >= F.col("last_updated"))), 0)
    starts = F.when(F.col("last_updated") <= C.epoch_day("delivered_sec"), F.col("delivered_sec")).otherwise(reached)
    return (changes.withColumn("loads", loads).withColumn("valid_from", starts)
            .where(F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
            .select("repo_name", "last_updated", "valid_from", "valid_to"))


def scheduled_load_drift(feed: DataFrame, repos: DataFrame) -> DataFrame:
    """Dates that the incremental loads have stored, beside those of a full rebuild.

    A load stores only dates after the newest one stored before it, so updates that come
    late are skipped for good.  ``stored_date`` is what all loads in turn leave behind and
    ``rebuilt_date`` what the whole feed gives on the last load's day; each is NULL where that table
    lacks the repository.  A rebuild is due when they differ too often.

    The newest stored date is a running maximum over the loads, because a load stores its
    newest date unless an equal or later one is there already.
    """
    history = repo_date_history(feed, repos).checkpoint()
    # One row per load.
    marks = (history.groupBy("valid_from").agg(F.max("last_updated").alias("newest"))
             .withColumn("mark", F.max("newest").over(Window.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1))))
    stored = F.col("mark").isNull() | (F.col("last_updated") > F.col("mark"))
    return (history.join(marks.select("valid_from", "mark"), "valid_from")
            .groupBy("repo_name").agg(F.max(F.when(stored, F.col("last_updated"))).alias("stored_date"),
                                      F.max(F.when(F.col("valid_to").isNull(), F.col("last_updated"))).alias("rebuilt_date"))
            .where("stored_date IS NOT NULL OR rebuilt_date IS NOT NULL"))
