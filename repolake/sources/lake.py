"""The date-partitioned Parquet lake: writing, reading, registering, compacting.

The lake holds one row per sampled file, laid out as
``year=Y/month=M/date=D`` folders (numbers not zero-padded).  It is a
versioned table: each write goes to a fresh version folder and becomes
visible only once it has committed, so readers see the old lake or the new
one and never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake import schemas, settings
from repolake.functions.columns import date_parts
from repolake.sources.versioned import VersionedTable, read_or_none


def lake_table(spark: SparkSession, root: str) -> VersionedTable:
    """The lake as a versioned table partitioned by year, month and date."""
    return VersionedTable(spark, root, schemas.LAKE, partition_by=schemas.LAKE_PARTITIONS)


def lake_rows(sample: DataFrame) -> DataFrame:
    """Swap ``last_updated`` for its year, month and day of month."""
    return sample.withColumns(date_parts("last_updated")).select(*schemas.LAKE.fieldNames())


def write_lake(spark: SparkSession, sample: DataFrame, root: str,
               one_file_per_day: bool = False) -> int:
    """Publish ``sample`` as a new lake version; the whole previous lake is
    replaced, so no stale row survives in any day folder."""
    return lake_table(spark, root).write(lake_rows(sample),
                                         files_per_partition=1 if one_file_per_day else None)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The current lake with its declared schema (64-bit partition columns)."""
    return lake_table(spark, root).read()


def day_path(spark: SparkSession, root: str, year: int, month: int, date: int) -> str:
    return f"{lake_table(spark, root).current_path()}/year={year}/month={month}/date={date}"


def read_lake_day(spark: SparkSession, root: str, year: int, month: int, date: int) -> DataFrame:
    """One day folder read on its own: the rows carry no partition columns.
    A day without rows has no folder and gives no rows."""
    day = read_or_none(spark, schemas.LAKE_DATA, day_path(spark, root, year, month, date))
    return spark.createDataFrame([], schemas.LAKE_DATA) if day is None else day


def lake_data_files(lake: DataFrame) -> DataFrame:
    """Distinct data files behind a lake DataFrame."""
    return lake.select(F.col("_metadata.file_path").alias("file_path")).distinct()


def read_part_file(spark: SparkSession, path: str) -> DataFrame:
    """A single data file read on its own, with the data columns only."""
    return spark.read.schema(schemas.LAKE_DATA).parquet(path)


def partition_inventory(lake: DataFrame) -> DataFrame:
    """Rows and data files per day folder of a lake read from storage."""
    return (lake.groupBy(*schemas.LAKE_PARTITIONS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.col("_metadata.file_path")).alias("n_files")))


def compact_lake(spark: SparkSession, root: str) -> int:
    """Rewrite the current lake as a new version with one file per day folder."""
    current = read_lake(spark, root)
    return lake_table(spark, root).write(current, files_per_partition=1)


def register_lake_table(spark: SparkSession, root: str, name: str = settings.LAKE_TABLE) -> DataFrame:
    """Expose the current lake as a catalog table with bigint partition columns.

    Registering again replaces the table definition; the data stays where it
    is, because the table is external.
    """
    location = lake_table(spark, root).current_path()
    if location is None:
        raise FileNotFoundError(f"no lake under {root}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.LAKE.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(schemas.LAKE_PARTITIONS)}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def export_parquet(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Export ``df`` as one flat Parquet folder under ``root``, which replaces the export
    before it for all readers, and read it back with the file table's schema."""
    table = VersionedTable(spark, root, schemas.FILE_CONTENTS)
    table.write(df)
    return table.read()
