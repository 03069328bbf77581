"""Streaming jobs that keep the file table and import counts current."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repolake import schemas
from repolake.functions import columns as C
from repolake.plans.datasets import package_imports, repo_file_contents
from repolake.session import checkpoint_root
from repolake.sources.versioned import VersionedTable, read_or_none
from repolake.streaming.commits import newest_commit_times, trigger_options
from repolake.streaming.sinks import KeyedTableSink

PACKAGE_COUNTS = T.StructType([T.StructField("package_name", T.StringType()),
                               T.StructField("n", T.LongType())])
DATES = "repo_name string, last_updated date, attempt string, batch_id bigint, try string"
BODIES = "file_id string, repo_name string, path string, content string, binary boolean, attempt string"
SNAPSHOTS = "root string, version bigint, batch_id bigint"


class FileTableUpdater:
    """Applies each batch of changed repository dates to the stored file table.

    Bodies and dates are logged apart.  A batch notes the date of every repository whose newest commit
    changed (``dates``; NULL when a future-dated commit now hides it), and writes the files (``bodies``)
    only of repositories that the table doesn't show yet.  So a new commit of a known repository costs one
    small row.  The table is the newest bodies of each repository with its newest date, which is the
    upsert by (file_id, repo_name, path) with hidden repositories removed.

    Every attempt at a batch writes folders of its own, and its dates come last.  Bodies of
    an attempt without dates are ignored, so a stopped batch leaves no trace, and nothing is overwritten.
    ``snapshot`` stores the table in one place, and reads that start from there only look at later batches.
    """

    def __init__(self, spark: SparkSession, root: str, files: DataFrame, contents: DataFrame,
                 as_of: _dt.date):
        self.root = root.rstrip("/")
        self.files = files
        self.contents = contents
        self.as_of = as_of
        self.spark = spark
        checkpoint_root(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = C.epoch_day("time_sec")
        changed = batch.select("repo_name", F.when(day <= F.lit(self.as_of), day).alias("last_updated")).checkpoint()
        if changed.isEmpty():
            return
        visible = changed.where("last_updated IS NOT NULL")
        shown = self._newest(before=batch_id)
        fresh = visible if shown is None else visible.join(shown.where("last_updated IS NOT NULL"), "repo_name", "left_anti")
        attempt = uuid.uuid4().hex
        bodies = repo_file_contents(self.files, self.contents, fresh, distinct=True).drop("last_updated")
        # The join leaves equal contents side by side, which this codec stores once for many rows.
        bodies.write.option("compression", "zstd").parquet(f"{self.root}/bodies/attempt={attempt}")
        written = fresh.select("repo_name", F.lit(attempt).alias("attempt"))
        (changed.join(written, "repo_name", "left").coalesce(1)
         .write.parquet(f"{self.root}/dates/batch_id={batch_id}/try={attempt}"))

    def _newest(self, after: int = -1, before: int | None = None) -> DataFrame | None:
        """Newest date of each repository that some batches changed, and the attempt that wrote its newest bodies."""
        dates = read_or_none(self.spark, DATES, f"{self.root}/dates")
        if dates is None:
            return None
        dates = dates.where(F.col("batch_id") > after)
        if before is not None:
            dates = dates.where(F.col("batch_id") < before)
        place = F.struct("batch_id", "try")
        return dates.groupBy("repo_name").agg(
            F.max_by("last_updated", place).alias("last_updated"),
            F.max(F.when(F.col("attempt").isNotNull(), F.struct("batch_id", "try", "attempt")))["attempt"].alias("attempt"))

    def read(self, start: VersionedTable | None = None) -> DataFrame:
        """The current table, from all batches or from the last snapshot in ``start`` and the batches after it."""
        return self._read(start, None)

    def _read(self, start: VersionedTable | None, before: int | None) -> DataFrame:
        columns = schemas.FILE_CONTENTS.fieldNames()
        table, after = self.spark.createDataFrame([], schemas.FILE_CONTENTS), -1
        taken = None if start is None else read_or_none(self.spark, SNAPSHOTS, f"{self.root}/snapshots")
        last = None if taken is None else taken.where(F.col("root") == start.root).orderBy(F.desc("version")).first()
        if last:
            table, after = start.read(last["version"]), last["batch_id"]
        newest = self._newest(after, before)
        if newest is None:
            return table
        bodies = read_or_none(self.spark, BODIES, f"{self.root}/bodies").join(newest.where("last_updated IS NOT NULL"), ["repo_name", "attempt"])
        dates = newest.select("repo_name", F.struct("last_updated", "attempt").alias("new"))
        kept = (table.join(dates, "repo_name", "left")
                .where("new IS NULL OR (new.attempt IS NULL AND new.last_updated IS NOT NULL)")
                .withColumn("last_updated", F.coalesce("new.last_updated", "last_updated")))
        return kept.select(columns).unionByName(bodies.select(columns))

    def snapshot(self, table: VersionedTable) -> int:
        """Store the current table as a new version of ``table``, from where later reads can start."""
        dates = read_or_none(self.spark, DATES, f"{self.root}/dates")
        last = -1 if dates is None else dates.agg(F.max("batch_id")).first()[0]
        version = table.write(self._read(table, last + 1))
        (self.spark.createDataFrame([(table.root, version, last)], SNAPSHOTS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/snapshots"))
        return version


def start_file_contents_upsert(stream: DataFrame, repos: DataFrame, updater: FileTableUpdater,
                               checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the file table current from a commit stream; see ``FileTableUpdater``."""
    return (newest_commit_times(stream, repos).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(updater)
            .trigger(**trigger_options(every)).start())


def read_lake_stream(spark: SparkSession, lake_version: str, files_per_batch: int | None = None) -> DataFrame:
    """The data files of a lake version as a stream (date columns come from
    the folder names)."""
    reader = spark.readStream.schema(schemas.LAKE).option("basePath", lake_version)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(lake_version)


def start_package_counts(stream: DataFrame, table_root: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """Running import lines per package text.  The file source logs the files
    it has read, so a file is counted once even across restarts."""
    counts = package_imports(stream).groupBy("package_name").agg(F.count(F.lit(1)).alias("n"))
    sink = KeyedTableSink(stream.sparkSession, table_root, PACKAGE_COUNTS, ["package_name"])
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink.upsert).trigger(**trigger_options(every)).start())


def read_package_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return KeyedTableSink(spark, table_root, PACKAGE_COUNTS, ["package_name"]).read()
