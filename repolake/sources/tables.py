"""The four raw tables, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from repolake import schemas, settings


@dataclass(frozen=True)
class SourcePaths:
    """Locations of the four raw tables."""

    repo_languages: str
    repo_commits: str
    repo_files: str
    blob_contents: str

    @classmethod
    def in_folder(cls, root: str) -> "SourcePaths":
        """Tables stored as ``<root>/<name>.parquet``."""
        root = root.rstrip("/")
        return cls(**{name: f"{root}/{name}.parquet" for name in schemas.SOURCES})


def read_source(spark: SparkSession, paths: SourcePaths, name: str) -> DataFrame:
    """Read one raw table by logical name with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(getattr(paths, name))


@dataclass(frozen=True)
class Sources:
    """The four raw tables as lazy DataFrames."""

    repo_languages: DataFrame
    repo_commits: DataFrame
    repo_files: DataFrame
    blob_contents: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: SourcePaths | str) -> "Sources":
        if isinstance(paths, str):
            paths = SourcePaths.in_folder(paths)
        return cls(**{name: read_source(spark, paths, name) for name in schemas.SOURCES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, tables: dict[str, str] | None = None) -> "Sources":
        """The four tables from the catalog, by their usual or given table
        names, projected to the declared columns."""
        tables = settings.CATALOG_TABLES if tables is None else tables
        out = {}
        for name, schema in schemas.SOURCES.items():
            df = spark.table(tables.get(name, name))
            out[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return cls(**out)
