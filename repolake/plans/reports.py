"""Reports over the lake: counts, shares and rankings of files, imports,
file names and phrases.

Each report takes the lake as a DataFrame (read from storage, or computed in
the same plan) and returns a small result.  Aggregations combine partial
counts before every shuffle, so a hot key such as a very common package costs
one row per partition, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake import settings
from repolake.functions import columns as C
from repolake.operators.ranking import count_by, top_k, top_k_per_group
from repolake.plans.datasets import import_rows, package_imports, python_files


def repo_count(lake: DataFrame) -> DataFrame:
    """Distinct repositories in the lake, of any file type."""
    return lake.agg(F.count_distinct("repo_name").alias("n_repos"))


def files_by_type(lake: DataFrame) -> DataFrame:
    """Lake rows that are Python files versus all others."""
    return count_by(lake.select(C.file_type("path").alias("file_type")), ["file_type"], "n_files")


def files_per_repo(lake: DataFrame) -> DataFrame:
    """Lake rows per repository, all file types."""
    return count_by(lake, ["repo_name"], "n_files")


def files_per_extension(lake: DataFrame) -> DataFrame:
    """Lake rows per file-name extension (case kept; '' for none)."""
    return count_by(lake.select(C.extension("path").alias("extension")), ["extension"], "n_files")


def binary_share_per_repo(lake: DataFrame) -> DataFrame:
    """Rows, binary rows (NULL flag counts as not binary) and their share per repository."""
    return (lake.groupBy("repo_name")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.coalesce(F.col("binary"), F.lit(False))).alias("n_binary"))
            .withColumn("binary_share", F.col("n_binary").cast("double") / F.col("n_files")))


def import_count(imports: DataFrame) -> DataFrame:
    """Total import lines."""
    return imports.agg(F.count(F.lit(1)).alias("n_imports"))


def import_style_share(imports: DataFrame) -> DataFrame:
    """Count and percent of all lines per import style.

    The total is a scalar subquery over the (at most two) per-style counts.
    """
    counts = count_by(imports, ["import_type"])
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def import_style_by_month(imports: DataFrame) -> DataFrame:
    """Import style counts and percent within each month."""
    counts = count_by(imports, ["year", "month", "import_type"])
    total = F.sum("n").over(Window.partitionBy("year", "month"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def relative_import_share(imports: DataFrame) -> DataFrame:
    """Share of 'from' lines whose module is relative (starts with '.')."""
    is_from = F.col("import_type") == "from"
    out = imports.agg(
        F.count_if(is_from).alias("n_from"),
        F.count_if(is_from & F.col("package_name").startswith(".")).alias("n_relative"))
    return out.withColumn("pct_relative", F.try_divide(F.lit(100.0) * F.col("n_relative"),
                                                       F.col("n_from")))


def phrase_count(lake: DataFrame, phrase: str = settings.NEVER_HAPPEN_PHRASE) -> DataFrame:
    """Python rows containing the phrase, and all non-overlapping occurrences."""
    py = python_files(lake).where(F.col("content").isNotNull())
    return py.agg(
        F.count_if(F.col("content").contains(phrase)).alias("n_files"),
        F.coalesce(F.sum(C.occurrences("content", phrase)), F.lit(0)).cast("bigint").alias("n_occurrences"))


def phrase_files(lake: DataFrame, phrase: str = settings.NEVER_HAPPEN_PHRASE) -> DataFrame:
    """Each distinct Python file containing the phrase, with its occurrences."""
    files = (python_files(lake).where(F.col("content").contains(phrase))
             .select("file_id", "repo_name", "path", C.occurrences("content", phrase).alias("n_occurrences")))
    return files.dropDuplicates(["file_id", "repo_name", "path"])


def _by_count_then(name: str):
    return [F.col("n").desc(), F.col(name).asc()]


def top_filenames(filenames: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent Python file names."""
    return top_k(count_by(filenames, ["filename"]), k, _by_count_then("filename"))


def top_packages(imports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent package texts (exact, untrimmed)."""
    return top_k(count_by(imports, ["package_name"]), k, _by_count_then("package_name"))


def report_slice_top_packages(imports: DataFrame, year: int, month: int, k: int = 10) -> DataFrame:
    """Top packages of one month: the filter reaches the lake's partition columns."""
    sliced = imports.where((F.col("year") == year) & (F.col("month") == month))
    return top_packages(sliced, k)


def top_third_party_packages(imports: DataFrame, k: int = 10,
                             stdlib: tuple[str, ...] = settings.STDLIB_MODULES) -> DataFrame:
    """The ``k`` most imported root modules outside the standard library.

    Relative imports have no root module and are dropped.  The standard
    library is a fixed literal list, checked with ``isin``.
    """
    modules = (imports.select(C.root_module("package_name").alias("module"))
               .where((F.col("module") != "") & ~F.col("module").isin(*stdlib)))
    return top_k(count_by(modules, ["module"]), k, _by_count_then("module"))


def top_packages_per_month(imports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent package texts in each month."""
    counts = count_by(imports, ["year", "month", "package_name"])
    ranked = top_k_per_group(counts, ["year", "month"], k, _by_count_then("package_name"))
    return ranked.select("year", "month", "rank", "package_name", "n")


def top_filenames_per_month(filenames: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent Python file names in each month."""
    counts = count_by(filenames, ["year", "month", "filename"])
    ranked = top_k_per_group(counts, ["year", "month"], k, _by_count_then("filename"))
    return ranked.select("year", "month", "rank", "filename", "n")


def package_first_month(imports: DataFrame) -> DataFrame:
    """Earliest (year, month) of each package text and its rows in that month."""
    monthly = count_by(imports, ["package_name", "year", "month"])
    first = monthly.groupBy("package_name").agg(
        F.min(F.struct("year", "month", "n")).alias("first"))
    return first.select("package_name", F.col("first.year").alias("first_year"),
                        F.col("first.month").alias("first_month"),
                        F.col("first.n").alias("n_first_month"))


def import_lines_per_file(lake: DataFrame) -> DataFrame:
    """Import lines of each distinct Python file (0 when none or NULL content)."""
    n = F.coalesce(F.size(C.import_lines("content")), F.lit(0))
    # Counted before the de-duplication, so no file body is shuffled.
    return (python_files(lake)
            .select("file_id", "repo_name", "path", F.greatest(n, F.lit(0)).cast("bigint").alias("n_import_lines"))
            .dropDuplicates(["file_id", "repo_name", "path"]))


def package_repo_reach(lake: DataFrame) -> DataFrame:
    """Import lines and distinct importing repositories per package text."""
    lines = import_rows(lake, "repo_name").select("repo_name", C.package_name("line").alias("package_name"))
    per_repo = count_by(lines, ["package_name", "repo_name"], "n_lines")
    return per_repo.groupBy("package_name").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_repos"))


def repo_top_package(lake: DataFrame) -> DataFrame:
    """Each repository's most imported package text (ties by name)."""
    lines = import_rows(lake, "repo_name").select("repo_name", C.package_name("line").alias("package_name"))
    counts = count_by(lines, ["repo_name", "package_name"])
    # A grouped minimum combines before the shuffle, also for one huge repository.
    best = counts.groupBy("repo_name").agg(F.min(F.struct((-F.col("n")).alias("less"), "package_name")).alias("best"))
    return best.select("repo_name", "best.package_name", (-F.col("best.less")).alias("n"))


def largest_python_files(lake: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest distinct Python files, in code points."""
    files = (python_files(lake).where(F.col("content").isNotNull())
             .select("file_id", "repo_name", "path", F.length("content").cast("bigint").alias("n_chars"))
             .dropDuplicates(["file_id", "repo_name", "path"]))
    order = [F.col("n_chars").desc(), F.col("repo_name").asc(), F.col("path").asc(), F.col("file_id").asc()]
    return top_k(files, k, order).select("rank", "file_id", "repo_name", "path", "n_chars")


def python_lines_per_repo(lake: DataFrame) -> DataFrame:
    """Distinct Python files and their lines of text per repository."""
    files = (python_files(lake)
             .select("file_id", "repo_name", "path", C.line_count("content").alias("n_lines"))
             .dropDuplicates(["file_id", "repo_name", "path"]))
    return files.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n_files"),
                                          F.sum("n_lines").cast("bigint").alias("n_lines"))


def lake_roundtrip_check(sample: DataFrame, lake: DataFrame) -> DataFrame:
    """Compare the sample (with date parts) and the lake as multisets.

    Rows of both sides are counted together per distinct row, NULLs included.  Contents travel as their
    hashes, so no file body is shuffled.
    """
    from repolake.sources.lake import lake_rows
    hashed = lambda df, side: df.withColumn("content", F.sha2("content", 256)).withColumn("side", F.lit(side))
    counts = (hashed(lake_rows(sample), "sample").unionByName(hashed(lake, "lake")).groupBy(*lake.columns)
              .agg(F.count_if(F.col("side") == "sample").alias("ns"), F.count_if(F.col("side") == "lake").alias("nl")))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    zero = F.lit(0)
    return counts.agg(total("ns").alias("n_sample"), total("nl").alias("n_lake"),
                      total(F.greatest(F.col("ns") - F.col("nl"), zero)).alias("n_missing"),
                      total(F.greatest(F.col("nl") - F.col("ns"), zero)).alias("n_extra"))


def monthly_lake_summary(lake: DataFrame) -> DataFrame:
    """Per month of the lake: repositories, files, Python files, import lines
    and the share of 'from' imports, in one pass over files and one over lines."""
    files = lake.groupBy("year", "month").agg(
        F.count_distinct("repo_name").alias("n_repos"),
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(C.is_python_path("path")).alias("n_python_files"))
    lines = (package_imports(lake).groupBy("year", "month")
             .agg(F.count(F.lit(1)).alias("n_import_lines"),
                  F.count_if(F.col("import_type") == "from").alias("n_from")))
    return (files.join(lines, ["year", "month"], "left")
            .select("year", "month", "n_repos", "n_files", "n_python_files",
                    F.coalesce(F.col("n_import_lines"), F.lit(0)).alias("n_import_lines"),
                    F.try_divide(F.lit(100.0) * F.col("n_from"), F.col("n_import_lines")).alias("pct_from")))


def top_modules_by_repo_reach(lake: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` root modules imported by the most repositories (ties by import
    lines, then name): a ranking that one very large repository cannot sway."""
    lines = (import_rows(lake, "repo_name")
             .select("repo_name", C.root_module(C.package_name("line")).alias("module"))
             .where(F.col("module") != ""))
    per_repo = count_by(lines, ["module", "repo_name"], "n_lines")
    per_module = per_repo.groupBy("module").agg(F.count(F.lit(1)).alias("n_repos"),
                                                F.sum("n_lines").cast("bigint").alias("n_lines"))
    order = [F.col("n_repos").desc(), F.col("n_lines").desc(), F.col("module").asc()]
    return top_k(per_module, k, order)


# An 'import' line that binds one module under another name, such as
# 'numpy as np': dotted module, ' as ', identifier, optional trailing blanks.
ALIAS_PATTERN = r"^([A-Za-z0-9_.]+) as ([A-Za-z0-9_]+)\s*$"


def top_import_aliases(imports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common (module, alias) pairs of 'import X as Y' lines."""
    aliased = (imports.where(F.col("import_type") == "import")
               .select(F.regexp_extract("package_name", ALIAS_PATTERN, 1).alias("module"),
                       F.regexp_extract("package_name", ALIAS_PATTERN, 2).alias("alias"))
               .where(F.col("module") != ""))
    counts = count_by(aliased, ["module", "alias"])
    return top_k(counts, k, [F.col("n").desc(), F.col("module").asc(), F.col("alias").asc()])


def top_package_pairs(lake: DataFrame, min_percent: int = 1) -> DataFrame:
    """How often two package texts are imported together: for each pair found in
    at least ``min_percent`` percent of the distinct Python files, the files importing both.

    Both packages of such a pair are in as many files themselves, so pairs are
    formed only among packages that are.  There are at most 100 / ``min_percent``
    times as many of these as a file has packages on average.
    """
    # Each file's package set is built before the de-duplication, so no file
    # body is shuffled.
    per_file = (python_files(lake)
                .select("file_id", "repo_name", "path",
                        F.array_distinct(F.transform(C.import_lines("content"),
                                                     lambda x: C.package_name(x))).alias("pkgs"))
                .dropDuplicates(["file_id", "repo_name", "path"])
                .checkpoint())
    often = F.lit(100) * F.col("n_files") >= F.lit(min_percent * per_file.count())
    wide = (per_file.select(F.explode("pkgs").alias("package_name"))
            .groupBy("package_name").agg(F.count(F.lit(1)).alias("n_files")).where(often).collect())
    names = sorted(r["package_name"] for r in wide)
    if len(names) < 2:
        return lake.sparkSession.createDataFrame(
            [], "rank bigint, package_a string, package_b string, n_files bigint")
    chosen = F.array_sort(F.array_intersect("pkgs", F.array(*[F.lit(n) for n in names])))
    pairs = per_file.select(chosen.alias("t")).where(F.size("t") >= 2).select(F.explode(F.flatten(
        F.transform(F.sequence(F.lit(0), F.size("t") - 2), lambda i: F.transform(
            F.slice("t", i + 2, F.size("t")), lambda b: F.struct(F.get("t", i).alias("package_a"),
                                                                b.alias("package_b")))))).alias("p"))
    counts = count_by(pairs.select("p.package_a", "p.package_b"), ["package_a", "package_b"], "n_files").where(often)
    order = [F.col("n_files").desc(), F.col("package_a").asc(), F.col("package_b").asc()]
    from repolake.operators.ranking import global_rank
    return global_rank(counts, order, "rank")


def package_cooccurrence(lake: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` pairs of package texts that most Python files import together.

    A pair found in n files needs two packages in n files.  So pairs are formed only among packages in at
    least ``floor`` files, and the floor is halved until ``k`` pairs reach it: all others are rarer.
    """
    per_file = (python_files(lake)
                .select("file_id", "repo_name", "path",
                        F.array_distinct(F.transform(C.import_lines("content"), lambda x: C.package_name(x))).alias("pkgs"))
                .dropDuplicates(["file_id", "repo_name", "path"])
                .select(F.monotonically_increasing_id().alias("file"), "pkgs")
                .select("file", F.explode("pkgs").alias("package_name"))
                .checkpoint())
    reach = count_by(per_file, ["package_name"], "n_files").checkpoint()
    # So many packages form k pairs.
    least = next(n for n in range(2, k + 3) if n * (n - 1) // 2 >= k)
    floor = min((r["n_files"] for r in reach.orderBy(F.desc("n_files")).limit(least).collect()), default=1)
    while True:
        common = per_file.join(reach.where(F.col("n_files") >= floor), "package_name", "left_semi")
        packages = common.groupBy("file").agg(F.array_sort(F.collect_list("package_name")).alias("t"))
        after = lambda a, i: F.transform(F.slice("t", i + 2, F.size("t")),
                                         lambda b: F.struct(a.alias("package_a"), b.alias("package_b")))
        counts = count_by(packages.select(F.inline(F.flatten(F.transform("t", after)))), ["package_a", "package_b"], "n_files")
        found = counts.where(F.col("n_files") >= floor).checkpoint()
        if floor == 1 or found.count() >= k:
            return top_k(found, k, [F.col("n_files").desc(), F.col("package_a").asc(), F.col("package_b").asc()])
        floor = max(floor // 2, 1)


def module_use_by_quarter(before: DataFrame, after: DataFrame) -> DataFrame:
    """Repositories of two windows that import each root module, as numbers and shares.

    ``before`` and ``after`` are file tables of different repositories.  A share is relative to the window's
    repositories with Python files, with or without imports.
    """
    files = python_files(before.withColumn("late", F.lit(False)).unionByName(after.withColumn("late", F.lit(True))))
    modules = F.array_distinct(F.transform(C.import_lines("content"), lambda x: C.root_module(C.package_name(x))))
    used = files.select("repo_name", "late", F.explode_outer(modules).alias("module")).distinct().checkpoint()
    everyone = lambda late: used.where(F.col("late") == late).agg(F.count_distinct("repo_name")).scalar()
    counts = used.where("module <> ''").groupBy("module").agg(F.count_if(~F.col("late")).alias("repos_before"),
                                                             F.count_if("late").alias("repos_after"))
    share = lambda part, late: (F.col(part) / F.nullif(everyone(late), F.lit(0)))
    return counts.select("module", "repos_before", "repos_after", share("repos_before", False).alias("share_before"),
                         share("repos_after", True).alias("share_after"))
