"""Data-quality checks: NULL counts and repeated values.

Each check yields one row (model, column_name, rule, failures).  All the
not-NULL checks of one table share a single aggregation pass; each uniqueness
check is a grouped count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableChecks:
    """Columns of one table checked for NULLs and for repeated values."""
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


# The checks declared on the four built tables.
STANDARD_CHECKS: dict[str, TableChecks] = {
    "python_repos": TableChecks(not_null=["repo_name"], unique=["repo_name"]),
    "repo_last_updated": TableChecks(not_null=["repo_name", "last_updated"], unique=["repo_name"]),
    "repo_file_contents": TableChecks(not_null=["repo_name", "last_updated", "path", "binary"]),
    "sample_file_contents": TableChecks(
        not_null=["file_id", "repo_name", "last_updated", "path", "binary"]),
}


class QualityCheckError(RuntimeError):
    """At least one check found failures; downstream steps must not run."""

    def __init__(self, failed: list, results: list):
        super().__init__("failed checks: " + ", ".join(
            f"{r['model']}.{r['column_name']} {r['rule']} ({r['failures']})" for r in failed))
        self.failed = failed
        self.results = results


def check_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """NULL count per column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "failures")
            .select(F.lit(model).alias("model"), "column_name",
                    F.lit("not_null").alias("rule"), F.col("failures").cast("bigint")))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    return (repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit("unique").alias("rule"), F.col("failures").cast("bigint")))


def run_checks(tables: Mapping[str, DataFrame],
               checks: Mapping[str, TableChecks] | None = None) -> DataFrame:
    """All checks of all tables as one DataFrame of (model, column_name, rule, failures)."""
    checks = STANDARD_CHECKS if checks is None else checks
    parts = []
    for model, spec in checks.items():
        df = tables[model]
        for column in spec.unique:
            parts.append(check_unique(df, model, column))
        if spec.not_null:
            parts.append(check_not_null(df, model, spec.not_null))
    return reduce(DataFrame.unionByName, parts)


def set_aside(df: DataFrame, model: str, checks: Mapping[str, TableChecks] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows that pass all checks of ``model`` and those that break one.

    A NULL breaks a not-null check, and every row of a repeated value breaks a uniqueness check.  A broken
    row comes once for each check, as (model, column_name, rule, row) with the row as JSON.
    """
    spec = (STANDARD_CHECKS if checks is None else checks)[model]
    broken = [(column, "not_null", df.where(F.col(column).isNull())) for column in spec.not_null]
    kept = df.dropna(subset=list(spec.not_null)) if spec.not_null else df
    for column in spec.unique:
        repeated = repeated_values(df, column).select(column)
        broken.append((column, "unique", df.join(repeated, column, "left_semi")))
        kept = kept.join(repeated, column, "left_anti")
    as_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")
    parts = [rows.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), as_json)
             for column, rule, rows in broken]
    return kept.select(df.columns), reduce(DataFrame.unionByName, parts)


def enforce(results: DataFrame) -> list:
    """Collect the (few) check rows and raise if any check failed."""
    rows = results.collect()
    failed = [r for r in rows if r["failures"]]
    if failed:
        raise QualityCheckError(failed, rows)
    return rows
