"""Incremental loading against a stored table.

The only state is the stored table itself.  Its high-water mark is the newest
``last_updated`` in the whole table; a load keeps rows strictly newer than the
mark and upserts them by key.  Nothing is ever deleted by an upsert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolake.sources.versioned import is_packed, pack_paths, unpack_paths, without


class DeltaKeyError(ValueError):
    """A delta has NULL or repeated keys and must not be merged."""


def high_water_mark(target: DataFrame, column: str = "last_updated") -> DataFrame:
    """One row holding the newest value of ``column``; NULL for an empty table."""
    return target.agg(F.max(column).alias("mark"))


def newer_than_mark(df: DataFrame, target: DataFrame | None, column: str = "last_updated") -> DataFrame:
    """Rows strictly newer than the target's table-wide mark.

    Without a target, or with an empty one (NULL mark), every row passes.
    The mark is a scalar subquery, so Spark evaluates it once.
    """
    if target is None:
        return df
    mark: Column = high_water_mark(target, column).scalar()
    return df.where(mark.isNull() | (F.col(column) > mark))


def check_delta_keys(delta: DataFrame, keys: Sequence[str], unique: bool) -> None:
    """Raise ``DeltaKeyError`` when a key column is NULL or, if ``unique``,
    when a key occurs twice.  One aggregation pass over the delta."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    aggs = [F.count_if(any_null).alias("null_keys")]
    if unique:
        aggs.append((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("repeats"))
    row = delta.agg(*aggs).first()
    if row["null_keys"]:
        raise DeltaKeyError(f"delta has {row['null_keys']} rows with a NULL key in {list(keys)}")
    if unique and row["repeats"]:
        raise DeltaKeyError(f"delta repeats {row['repeats']} keys of {list(keys)}")


def upsert_by_key(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                  distinct_delta: bool = False) -> DataFrame:
    """Replace every target row whose key occurs in the delta, insert the
    delta rows, and keep all other target rows (repeats included).

    ``distinct_delta`` inserts one copy of each distinct delta row.  A file table in packed form stays so;
    the delta may have either form.
    """
    keys = list(keys)
    incoming = unpack_paths(delta).distinct() if distinct_delta else delta
    incoming = pack_paths(incoming) if is_packed(target) else unpack_paths(incoming)
    kept = without(target, delta, keys)
    return kept.unionByName(incoming.select(*target.columns))
