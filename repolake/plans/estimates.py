"""Approximate reports: sketches that stay small however large the lake grows.

* Distinct counts use HyperLogLog: mergeable sketches, which stay small for small
  counts, where there are many groups, and ``approx_count_distinct`` elsewhere.
* Heavy-hitter package texts use Spark's frequent-items sketch.
* File-length quantiles use Spark's Greenwald-Khanna based
  ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.functions import columns as C
from repolake.plans.datasets import import_rows, python_files

# Relative standard deviation asked of HyperLogLog++ (1%).
DISTINCT_RSD = 0.01
# Registers (as a power of 2) of the sketch for one group: a deviation of 0.8%.
SKETCH_POWER = 14
# Counters of the frequent-items sketch, and the most items asked of it: more than
# can reach the share below.
HEAVY_HITTER_COUNTERS, HEAVY_HITTER_ITEMS = 10000, 200
# Estimated share of rows at which a package text is reported; halfway
# between the share that must be reported (1%) and the share that must not (0.5%).
HEAVY_HITTER_SHARE = 0.0075
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_repos_per_package(lake: DataFrame) -> DataFrame:
    """Estimated distinct importing repositories per package text."""
    lines = import_rows(lake, "repo_name").select("repo_name", C.package_name("line").alias("package_name"))
    return lines.groupBy("package_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("repo_name", SKETCH_POWER)).cast("double").alias("n_repos_est"))


def approx_top_packages(imports: DataFrame) -> DataFrame:
    """Package texts with an estimated share of at least 0.75% of import lines."""
    top = F.expr(f"approx_top_k(package_name, {HEAVY_HITTER_ITEMS}, {HEAVY_HITTER_COUNTERS})")
    found = imports.agg(top.alias("top"), F.count("package_name").alias("n_rows"))
    return (found.select("n_rows", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= HEAVY_HITTER_SHARE * F.col("n_rows")))
            .select(F.col("item").alias("package_name"), F.col("count").alias("n_est")))


def approx_python_file_length_quantiles(lake: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Python file length."""
    # The length is taken before the de-duplication, so no file body is shuffled.
    files = (python_files(lake).where(F.col("content").isNotNull())
             .select("file_id", "repo_name", "path", F.length("content").alias("n_chars"))
             .dropDuplicates(["file_id", "repo_name", "path"]))
    q = files.agg(F.percentile_approx("n_chars", list(QUANTILES), QUANTILE_ACCURACY).alias("q"))
    return q.select(F.posexplode("q").alias("i", "n_chars_q")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("n_chars_q").cast("bigint"))


def approx_distinct_filenames(filenames: DataFrame) -> DataFrame:
    """Estimated distinct Python file names per month."""
    return filenames.groupBy("year", "month").agg(
        F.approx_count_distinct("filename", DISTINCT_RSD).cast("double").alias("n_filenames_est"))
