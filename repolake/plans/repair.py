"""Correct the stored tables where incremental loads have dated repositories wrongly.

``history.scheduled_load_drift`` tells how far the stored dates have drifted.  A repair then brings both
stored tables to the dates of a full rebuild, and rewrites only the buckets of the repositories concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.plans.datasets import repo_file_contents
from repolake.sources.versioned import ConflictError, VersionedTable, without


def _wrong(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Repositories whose stored dates aren't exactly the rebuilt one, with that (NULL if they have none)."""
    held = (stored.groupBy("repo_name").agg(F.min("last_updated").alias("oldest"), F.max("last_updated").alias("newest")))
    return (held.join(rebuilt.select("repo_name", "last_updated"), "repo_name", "full")
            .where(~(F.col("last_updated").eqNullSafe(F.col("oldest")) & F.col("last_updated").eqNullSafe(F.col("newest"))))
            .select("repo_name", "last_updated").checkpoint())


def _replace(table: VersionedTable, base: int, wrong: DataFrame, rows: DataFrame) -> None:
    """Commit the version after ``base``, in which the rows of wrong repositories are replaced."""
    touched = table.buckets_of(wrong)
    if touched:
        stored, stay = table.read_for_update(base, touched, wrong, ["repo_name"])
        kept = without(stored, wrong, ["repo_name"])
        table.write(kept.unionByName(rows.select(kept.columns)), base=base, buckets=touched, stay=stay)


def repair_drifted_tables(dates: VersionedTable, file_table: VersionedTable, rebuilt: DataFrame, files: DataFrame,
                          contents: DataFrame, attempts: int = 5) -> None:
    """Give every repository in both tables its date in ``rebuilt``, and remove those without one.

    Missing repositories are added with their files.  If a load commits to a table meanwhile, the repair's
    own commit is refused and it starts again from the new version, so that load isn't lost.  Both tables
    can be read throughout, and a second repair changes nothing.
    """
    for attempt in range(1, attempts + 1):
        bases = dates.current_version(), file_table.current_version()
        try:
            wrong = _wrong(dates.read(bases[0]), rebuilt)
            _replace(dates, bases[0], wrong, wrong.where("last_updated IS NOT NULL"))
            wrong = _wrong(file_table.read(bases[1]), rebuilt)
            dated = wrong.where("last_updated IS NOT NULL")
            _replace(file_table, bases[1], wrong, repo_file_contents(files, contents, dated, distinct=True, packed=True))
            return
        except ConflictError:
            if attempt == attempts:
                raise
