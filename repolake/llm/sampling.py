"""Bounded samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(rows: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """About ``size`` distinct rows, or as many for each value of the column ``by``; all where there are fewer.

    Rows are chosen by their hash, and copies of a row count once.
    """
    place = F.xxhash64(F.lit(5), *rows.columns)
    held = F.approx_count_distinct(place).alias("_held")
    sizes = rows.groupBy(by).agg(held) if by else None
    counted = rows.join(F.broadcast(sizes), by) if by else rows.withColumn("_held", F.lit(rows.select(held).first()[0]))
    return counted.where(place / float(1 << 64) + 0.5 < size / F.greatest("_held", F.lit(1))).select(rows.columns).distinct()
