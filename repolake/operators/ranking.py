"""Rankings: counts per key, global top-k and top-k within groups.

Ties are broken by the ordering columns in ascending (binary string) order, so
every ranking is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Spark plans the sort plus limit as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select(rank_name, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a 1-based rank.

    A row-number filter lets Spark insert a group limit below the window, so
    each partition keeps at most ``k`` rows per group before the final sort.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_name) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """1-based position of every row in ``order``, without a single-task window.

    The rows are range-partitioned and sorted; each row's position is its
    offset inside its sorted partition plus the row count of all earlier
    partitions.  Only one small row per partition (its count) is combined
    across partitions.  The sorted rows are checkpointed so that both passes
    see the same partitioning.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    first_id = tagged.groupBy("_part").agg(F.min("_mono").alias("_first"))
    bounds = offsets.join(first_id, "_part")
    ranked = tagged.join(F.broadcast(bounds), "_part").withColumn(
        rank_name,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
    return ranked.select(rank_name, *df.columns)
