"""Deal documents into shards of nearly equal size by sampled splitters.

A size-weighted sample of the record keys gives quantile boundaries, and these
cut the keys into many small ranges.  Overfull ranges are subdivided.  The
ranges then go to the shards, largest first, each to the emptiest shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.session import stored

# Ranges for each shard, sampled keys for each range, and rows for each range at most.
RANGES, SAMPLES, RANGE_ROWS = 64, 16, 1_000_000


def splitters(keys: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Boundaries that cut the keys into about ``ranges`` ranges of equal size.

    A row is drawn with a probability in proportion to its size, from a hash of its
    id, so at most ranges * SAMPLES rows are expected whatever the input.
    """
    step = max(1.0, total / (ranges * SAMPLES))
    chance = (F.xxhash64(F.lit(17), "key", "doc_id") / float(1 << 64)) + 0.5
    drawn = (keys.where(chance < F.col("size") / step)
             .select("key", F.greatest(F.col("size").cast("double"), F.lit(step)).alias("weight")).toPandas())
    drawn = drawn.sort_values("key")
    reached = drawn["weight"].cumsum().to_numpy()
    at = np.searchsorted(reached, np.arange(1, ranges) * (reached[-1] if len(reached) else 0) / ranges)
    return np.unique(drawn["key"].to_numpy()[at[at < len(reached)]])


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal every row of ``docs`` into a shard so that all shards hold nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot (the row's place in its shard, without gaps from 0).  Rows are
    ordered by a hash of their text, so equal texts come to the same shard
    unless they fill half a shard and must be divided.  A null text counts as an empty
    one.  Null and repeated ids are dealt like others, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keys = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(RANGES * shards, rows // RANGE_ROWS)
    # A splitter closes one range, and the hot key of a range lies at its end.
    ends = splitters(keys, total, ranges)

    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for key in batches:
            found = np.searchsorted(ends, key)
            on_end = (found < len(ends)) & (np.append(ends, 0)[found] == key)
            yield pd.Series(2 * found + on_end)

    ranged = keys.withColumn("range", F.pandas_udf(locate, "long")("key"))
    # What fills half a shard or more is overfull: it is divided by a hash of the ids.
    full = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
            .where((F.col("bytes") * 2 * shards > total) | (F.col("n") > 2 * RANGE_ROWS)))
    divided = (full.select("range", F.greatest(F.ceil(F.col("bytes") * ranges / F.lit(max(total, 1))),
                                               F.ceil(F.col("n") / RANGE_ROWS)).alias("parts")))
    parts = {r["range"]: r["parts"] for r in divided.collect()}
    part = F.lit(0).cast("long")
    if parts:
        of = F.create_map(*(F.lit(x).cast("long") for pair in parts.items() for x in pair))
        part = F.coalesce(F.pmod(F.xxhash64("doc_id", "size"), F.try_element_at(of, F.col("range"))), part)
    pieces = stored(ranged.withColumn("part", part), "shard-ranges")
    sizes = pieces.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    placed = [(r["range"], r["part"], *at) for r, at in _deal(sizes.collect(), shards)]
    table = docs.sparkSession.createDataFrame(placed, "range long, part long, shard int, before long")
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id", "size"))
    return (pieces.withColumn("place", place).join(F.broadcast(table), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def _deal(ranges: list, shards: int) -> Iterator[tuple]:
    """Each range with its shard and the number of rows before it there.

    The number of ranges is set by the number of shards, and by one range for every
    million rows beyond that.
    """
    heap = [(0, shard, 0) for shard in range(shards)]
    for r in sorted(ranges, key=lambda r: (-r["bytes"], r["range"], r["part"])):
        held, shard, rows = heap[0]
        yield r, (shard, rows)
        heapq.heapreplace(heap, (held + r["bytes"], shard, rows + r["n"]))
