"""Narrowing a wide table before it is joined with few rows of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the bitmap that tells which keys are wanted.
WORDS = 1 << 20


def possible_matches(df: DataFrame, wanted: DataFrame, keys: Sequence[str], others: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``keys`` may occur in ``wanted``: all that do, and few others.

    With ``others``, exactly the remaining rows, none of which occurs there.

    A bitmap of the wanted keys' hashes is broadcast, at most ``WORDS`` rows however large ``wanted``
    is, so ``df`` isn't shuffled.  The join that follows then moves little more than it returns.
    """
    mark = F.xxhash64(*keys)
    word, bit = F.pmod(F.shiftright(mark, 6), F.lit(WORDS)), mark.bitwiseAND(F.lit(63)).cast("int")
    masks = (wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_mask")))
    found = F.coalesce(F.getbit("_mask", "_at"), F.lit(0)) == 1
    return (df.withColumns({"_word": word, "_at": bit}).join(F.broadcast(masks), "_word", "left" if others else "inner")
            .where(~found if others else found).select(*df.columns))
