"""An index of the words in source files, to find words and phrases without reading file bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.sources.versioned import VersionedTable

TERM = "[A-Za-z0-9_]+"
INDEX = "term string, file_id string, positions array<bigint>"


def term_positions(contents: DataFrame) -> DataFrame:
    """One row per term and file: term, file_id and the numbers of all its occurrences, ascending.

    ``contents`` has file_id and content, each id once.  A term is a longest run of ASCII letters, digits and
    underscores, case kept.  The terms of a file are numbered from 0 across lines.  Files without terms,
    or without content, have no row.
    """
    terms = F.regexp_extract_all("content", F.lit(TERM), F.lit(0))
    return (contents.select("file_id", F.posexplode(terms).alias("at", "term"))
            .groupBy("term", "file_id").agg(F.sort_array(F.collect_list(F.col("at").cast("bigint"))).alias("positions")))


def index_table(spark: SparkSession, root: str, buckets: int = 64) -> VersionedTable:
    """The stored index, in buckets of terms: a lookup reads one bucket for each term."""
    schema = spark.createDataFrame([], INDEX).schema
    return VersionedTable(spark, root, schema, bucket_by="term", buckets=buckets)


def find_phrase(index: VersionedTable, phrase: str) -> DataFrame:
    """Where the terms of a phrase follow each other: file_id and the position of the first.

    What stands between the terms doesn't matter.  Only the index is read.  A phrase without terms is nowhere.
    """
    spark = index.spark
    wanted = (spark.createDataFrame([(phrase,)], "content string")
              .select(F.posexplode(F.regexp_extract_all("content", F.lit(TERM), F.lit(0))).alias("nth", "term")))
    terms = [(r["nth"], r["term"]) for r in wanted.collect()]
    held = index.read(buckets=index.buckets_of(wanted)).where(F.col("term").isin([term for _, term in terms]))
    starts = (held.join(F.broadcast(wanted), "term").select("file_id", "nth", F.explode("positions").alias("at"))
              .select("file_id", (F.col("at") - F.col("nth")).alias("position")))
    return (starts.groupBy("file_id", "position").agg(F.count(F.lit(1)).alias("found"))
            .where(F.col("found") == len(terms)).select("file_id", "position"))
