"""Versioned Parquet tables.

Plain Parquet has no MERGE and cannot overwrite a folder that the writing plan
also reads.  A versioned table therefore writes every new state to a folder of its
own and then commits it with one small Parquet table, ``<root>/_log/version=<n>``,
that lists the folders in which the version's rows lie.  The current version is the
newest one committed.  Readers never see a half-written version, and a stopped write
leaves only a folder that no commit names.  Folder names carry a random suffix, so
a restarted write never collides with the leftovers of a stopped one.

A file table in buckets keeps one row for all files of a repository that share a content, with their
paths in a list.  It can be read and written in this packed form, so that contents move once for all
of these files; other readers get one row for each file.

A table can be divided into buckets by a key.  A load then rewrites only the buckets
that it touches, and the new version shares the files of all others with the one before.

Two writers may start from the same version.  Both would commit the same number, so the
second one fails with ``ConflictError`` and has to start again from the new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from repolake.operators.lookup import possible_matches

LOG = "_log"
# Columns that many files of a file table share.  Contents of at least so many characters travel once for all of them.
BODY, LONG = ("file_id", "content", "binary"), 1000
# The paths at which a repository has a content, as stored.
PATHS = StructField("paths", ArrayType(StructType([StructField("path", StringType())])))
# One row for each bucket of a version; ``bucket`` is NULL for a version without buckets or rows.
LOG_SCHEMA = "version bigint, folder string, bucket int, buckets int, n_rows bigint, committed_at timestamp"


class ConflictError(RuntimeError):
    """Another writer has committed since this one read the table."""


def read_or_none(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """``spark.read.parquet(path)`` with a declared schema, or None when the
    path does not exist."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise


def packed(df: DataFrame, *by: str) -> DataFrame:
    """Rows with one long content and the same ``by`` as one row, their other columns in the array ``rows``.

    Rows with a short content stay apart, however many share it.
    """
    rest = [c for c in df.columns if c not in (*BODY, *by)]
    apart = F.when(F.length("content") >= LONG, F.lit(0)).otherwise(F.xxhash64(*rest))
    return df.groupBy(*by, *BODY, apart.alias("apart")).agg(F.collect_list(F.struct(*rest)).alias("rows")).drop("apart")


def is_packed(df: DataFrame) -> bool:
    """Whether ``path`` holds a list of paths."""
    return "path" in df.columns and isinstance(df.schema["path"].dataType, ArrayType)


def pack_paths(df: DataFrame) -> DataFrame:
    """Rows of a file table that differ only in ``path`` as one row, with a list of all their paths."""
    if is_packed(df):
        return df
    rest = [c for c in df.columns if c != "path"]
    return df.groupBy(*rest).agg(F.collect_list(F.struct("path")).alias("path")).select(*df.columns)


def unpack_paths(df: DataFrame) -> DataFrame:
    """One row for each path in the lists that ``pack_paths`` made."""
    return df.select(*[c for c in df.columns if c != "path"], F.inline("path")).select(*df.columns) if is_packed(df) else df


def distinct_files(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for a file table, without moving a long content for each of its rows."""
    parts = packed(df.withColumn("part", F.pmod(F.xxhash64("repo_name"), F.lit(64))), "part")
    return parts.select(*BODY, F.inline(F.array_distinct("rows"))).select(*df.columns)


def without(df: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys ``gone`` lacks.  Of a file table only short columns are compared, and each content joins them again.

    Rows in packed form stay so.
    """
    gone = unpack_paths(gone).select(*keys)
    if is_packed(df):
        return pack_paths(without(unpack_paths(df), gone, keys))
    if not set(BODY) <= set(df.columns):
        return df.join(gone, list(keys), "left_anti")
    marks = {"_one": F.xxhash64(*BODY), "_two": F.hash(*BODY)}
    marked = df.withColumns(marks)
    kept = marked.drop("content", "binary").join(gone, list(keys), "left_anti")
    bodies = (possible_matches(marked, kept, list(marks)).groupBy(*marks)
              .agg(F.first(F.struct("content", "binary")).alias("_body")))
    return kept.join(bodies, list(marks)).select("*", "_body.*").select(*df.columns)


class VersionedTable:
    """A Parquet table stored as immutable versions under one root.

    ``bucket_by`` names the key of its buckets.  Their number holds for whole
    tables written from now on; a partial write keeps that of the stored table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_by: tuple[str, ...] = (), bucket_by: str | None = None, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.bucket_by = bucket_by
        self.buckets = buckets
        self.packs = bucket_by == "repo_name" and {*BODY, "path"} <= set(schema.fieldNames())

    def log(self) -> DataFrame:
        """All commits, one row for each version and bucket."""
        log = read_or_none(self.spark, LOG_SCHEMA, f"{self.root}/{LOG}")
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def _entries(self, version: int | None = None) -> list:
        """The log rows of one version, by default the newest; at most one per bucket."""
        log = self.log()
        wanted = log.agg(F.max("version")).scalar() if version is None else F.lit(version)
        return log.where(F.col("version") == wanted).collect()

    def current_version(self) -> int | None:
        """Newest committed version, or None when the table does not exist."""
        return self.log().agg(F.max("version")).first()[0]

    def exists(self) -> bool:
        return self.current_version() is not None

    def current_path(self) -> str | None:
        """Folder of the current version of a table without buckets."""
        entries = self._entries()
        return f"{self.root}/{entries[0]['folder']}" if entries else None

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Buckets of the current version into which rows of ``df`` fall."""
        count = self._entries()[0]["buckets"]
        return [r["bucket"] for r in df.select(self._bucket(count)).distinct().collect()]

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(count)).cast("int").alias("bucket")

    def read(self, version: int | None = None, buckets: Sequence[int] | None = None, packed: bool = False) -> DataFrame:
        """The current or an earlier version, or some of its buckets, with the declared schema.

        With ``packed``, a file table in buckets comes as it is stored, with lists of paths.
        """
        entries = self._entries(version)
        if not entries:
            raise FileNotFoundError(f"no committed version {version or ''} under {self.root}")
        reader = self.spark.read.schema(self.schema)
        if self.packs:
            reader = reader.schema(StructType([*self.schema.fields, PATHS]))
        if self.bucket_by:
            paths = [f"{self.root}/{e['folder']}/bucket={e['bucket']}" for e in entries
                     if e["bucket"] is not None and (buckets is None or e["bucket"] in buckets)]
            if not paths:
                empty = self.spark.createDataFrame([], self.schema)
                return pack_paths(empty) if packed and self.packs else empty
            if not self.packs:
                return reader.parquet(*paths)
            # Files from before lists of paths were stored have a plain path.
            lists = F.coalesce("paths", F.array(F.struct("path")))
            stored = reader.parquet(*paths).withColumn("path", lists).drop("paths")
            return stored if packed else unpack_paths(stored)
        path = f"{self.root}/{entries[0]['folder']}"
        if self.partition_by:
            reader = reader.option("basePath", path)
        return reader.parquet(path)

    def read_for_update(self, version: int, buckets: Sequence[int], gone: DataFrame,
                        keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
        """Rows of some buckets as two frames: those that may have keys of ``gone``, and all others of a file table.

        An update can hand the others to ``write`` as ``stay``, and they aren't shuffled.
        """
        stored = self.read(version, buckets, packed=True)
        if not self.packs:
            return stored, None
        whole = [k for k in keys if k != "path"]
        return possible_matches(stored, gone, whole), possible_matches(stored, gone, whole, others=True)

    def write(self, df: DataFrame, files_per_partition: int | None = None, base: int | None = None,
              buckets: Sequence[int] | None = None, stay: DataFrame | None = None) -> int:
        """Write ``df`` as the version after ``base``, commit it, and return its number.

        ``base`` is the version that ``df`` was computed from, by default the current one.  With
        ``buckets``, ``df`` replaces just these, and the version shares all others with ``base``.
        A file table may come in packed form.  ``stay`` has further rows for these buckets, from ``read_for_update``:
        each task writes those that it reads, so a bucket gets one file from each such task at most.
        """
        base = self.current_version() if base is None else base
        number = (base or 0) + 1
        folder = f"v={number}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        out, layout = df.select(*self.schema.fieldNames()), self.partition_by
        kept, count = [], None
        if self.bucket_by:
            kept = [] if buckets is None else [e for e in self._entries(base) if e["bucket"] not in (None, *buckets)]
            count = self.buckets if buckets is None else self._entries(base)[0]["buckets"]
            out, layout = out.withColumn("bucket", self._bucket(count)), ("bucket",)
        if self.packs:
            out = pack_paths(out).hint("rebalance", *layout)
            if stay is not None:
                out = out.unionByName(stay.withColumn("bucket", self._bucket(count)))
            out = out.withColumnRenamed("path", "paths").sortWithinPartitions(*layout, "file_id")
        elif is_packed(out) and files_per_partition != 1:
            out = unpack_paths(out.hint("rebalance", *layout).sortWithinPartitions(*layout, "file_id"))
        elif layout:
            out = unpack_paths(out)
            columns, shared = out.columns, set(BODY) <= set(out.columns)
            out = packed(out, *layout) if shared else out
            out = out.repartition(*layout) if files_per_partition == 1 else out.hint("rebalance", *layout)
            out = out.select("*", F.inline("rows")).select(*columns) if shared else out
        # Equal contents are neighbours now, which this codec stores once for many rows.
        out.write.mode("errorifexists").option("compression", "zstd").partitionBy(*layout).parquet(path)
        # Only the files' footers are read to count the rows, or the lists of paths.
        written = self.spark.read.schema(StructType([PATHS, StructField("bucket", IntegerType())]) if self.packs else "bucket int").parquet(path)
        size = F.sum(F.size("paths")) if self.packs else F.count("*")
        counts = [(r["bucket"], r["n"]) for r in written.groupBy("bucket").agg(size.alias("n")).collect()]
        entries = [(folder, bucket, count, n) for bucket, n in counts or [(None, 0)]]
        self._commit(number, entries + [(e["folder"], e["bucket"], count, e["n_rows"]) for e in kept])
        return number

    def _commit(self, number: int, entries: list[tuple]) -> None:
        log = self.spark.createDataFrame(entries, "folder string, bucket int, buckets int, n_rows bigint")
        try:
            (log.withColumn("committed_at", F.current_timestamp()).coalesce(1)
             .write.mode("errorifexists").parquet(f"{self.root}/{LOG}/version={number}"))
        except AnalysisException as error:
            if "PATH_ALREADY_EXISTS" in str(error):
                raise ConflictError(f"version {number} of {self.root} was committed by another writer") from error
            raise

    def superseded(self) -> DataFrame:
        """Folders that only earlier versions use: version, folder (with its root) and n_rows of that version.

        A folder stays as long as the current version shares a bucket of it.
        """
        log = self.log()
        current = log.where(F.col("version") == log.agg(F.max("version")).scalar())
        own = F.concat(F.lit("v="), F.col("version"), F.lit("-"))
        folders = log.where(F.col("folder").startswith(own)).select("version", "folder").distinct()
        sizes = log.groupBy("version").agg(F.sum("n_rows").alias("n_rows"))
        return (folders.join(current.select("folder"), "folder", "left_anti").join(sizes, "version")
                .select("version", F.concat(F.lit(f"{self.root}/"), "folder").alias("folder"), "n_rows"))


def obsolete_versions(tables: dict[str, VersionedTable]) -> DataFrame:
    """Folders of old versions that no reader needs any more, for operations to remove.

    One row for each table (by the given name) and superseded version: dataset, run (the version), folder and
    n_rows (the rows which that version holds).  Without these folders all tables still read the same.  Readers
    that opened a table before its last commit should have finished first.
    """
    return reduce(DataFrame.unionByName, [
        table.superseded().select(F.lit(name).alias("dataset"), F.col("version").alias("run"), "folder", "n_rows")
        for name, table in tables.items()])
