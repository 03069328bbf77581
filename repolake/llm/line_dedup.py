"""Drop lines that occur in several documents, except in the first of them.

An index keeps the hashes of all lines seen so far in sorted runs, bucketed by
hash.  A new batch of documents is merged against the runs: lines that no run
holds form a new run.  When enough runs of a level have gathered, they are
compacted into one run of the next level.  Everything is plain DataFrame work.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.session import numbered, scratch_dir, stored

# The characters stripped from both ends of a line before it is compared.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 10
# A null doc_id counts as one id that comes after all others.
NO_ID = (1 << 63) - 1
HASH = ["h1", "h2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of numbered documents that is long enough to be compared: doc (its id),
    row, its position and a 128-bit hash of the stripped, lower-cased line."""
    lines = (docs.select(F.coalesce("doc.doc_id", F.lit(NO_ID)).alias("doc"), "row",
                         F.posexplode(_lines(F.translate("doc.text", UPPER, LOWER))).alias("at", "line"))
             .select("doc", "row", "at", F.btrim("line", F.lit(BLANKS)).alias("line")))
    return (lines.where(F.char_length("line") >= min_chars)
            .select("doc", "row", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))


class LineIndex:
    """Hashes of all lines added so far, each with the row of the first document that held it.

    Batches must come in ascending order of doc_id.  Runs are bucketed tables, so that a batch
    is shuffled once and the runs are not shuffled at all.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 4):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root, self.name = scratch_dir(spark, "lines"), f"lines_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[int]] = [[]]
        self.written = 0

    def runs(self) -> list[int]:
        return [run for level in self.levels for run in level]

    def table(self, run: int) -> DataFrame:
        return self.spark.table(f"{self.name}_{run}")

    def _write(self, keys: DataFrame, level: int) -> None:
        self.written += 1
        (keys.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self.root}/{self.written}").saveAsTable(f"{self.name}_{self.written}"))
        self.levels[level].append(self.written)

    def add(self, keys: DataFrame) -> None:
        """Add those lines of a batch (see ``line_keys``) that no run holds, and compact where due."""
        new = keys.groupBy(*HASH).agg(F.min(F.struct("doc", "row")).alias("first")).select(*HASH, "first.row")
        for run in self.runs():
            new = new.join(self.table(run), HASH, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            if level + 1 == len(self.levels):
                self.levels.append([])
            full, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.unionByName, map(self.table, full)), level + 1)
            level += 1

    def first_holders(self) -> DataFrame:
        """Hash and first row of every line, read from the files of the current runs."""
        return self.spark.read.schema("h1 long, h2 long, row long").parquet(
            *(f"{self.root}/{run}" for run in self.runs()))

    def close(self) -> None:
        """Take the runs' names out of the catalog; their files stay."""
        for run in range(1, self.written + 1):
            self.spark.sql(f"DROP TABLE {self.name}_{run}")


def dedup_lines(docs: DataFrame, batches: int = 5, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove every line that an earlier document holds.

    Lines are split at line breaks.  They are compared without blanks at both
    ends and with A-Z lower-cased, and only if at least ``min_chars`` characters
    are left.  A line found in several documents stays in the one with the
    smallest doc_id, there also repeatedly.  Returns all columns of ``docs``
    with the new ``text``, then n_lines (before) and n_dropped, which replace columns of
    these names.

    A null or empty text is one empty line and gives an empty text.  Null ids
    come after all others.  Rows that share an id, or have none, are documents of their
    own.  An empty table gives no rows.
    """
    every = numbered(docs)
    keys = stored(line_keys(every, min_chars), "line-keys")
    index = LineIndex(docs.sparkSession)
    edges = keys.select(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0]
    bounds = [-(1 << 63) - 1, *sorted(set(edges or []) - {NO_ID}), NO_ID]
    for low, high in zip(bounds, bounds[1:]):
        index.add(keys.where(F.col("doc").between(low + 1, high)))
    index.close()
    # A document may only keep the lines that it was the first to hold.
    dropped = (keys.join(index.first_holders(), [*HASH, "row"], "left_anti")
               .groupBy("row").agg(F.collect_set("at").alias("dropped")))
    lines, gone = _lines(F.col("d.doc.text")), F.col("x.dropped")
    left = F.get(F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone), lambda i: F.get(all_lines, i)), "\n")), F.lit(0))
    text = F.when(gone.isNull(), F.coalesce("d.doc.text", F.lit(""))).otherwise(left).alias("text")
    return (every.alias("d").join(dropped.alias("x"), F.col("d.row") == F.col("x.row"), "left")
            .select(*(text if c == "text" else F.col(f"d.doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped")))
