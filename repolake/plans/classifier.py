"""Predict from a repository's files whether it lists Python first.

Features come from the file table only: the share of each common file
extension among the repository's files (a bag of extensions), the share of
'.py' paths, markers such as 'setup.py' or 'requirements.txt', and the
number of files and branches.  The extension vocabulary is the most widespread
extensions among training repositories, so the model's width is fixed no
matter how many repositories there are.  All features come from one grouped
pass with partial aggregation; the model is a Spark ML random forest, trained
in a distributed way with a fixed seed.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.functions import columns as C
from repolake.operators.ranking import global_rank
from repolake import settings

# Number of extensions kept as features.
VOCABULARY_SIZE = 60
# Share of the labelled repositories with files held out, by name order.
EVALUATION_SHARE = 0.2
# Forest size, depth and seed.
TREES = 200
DEPTH = 8
SEED = 7
MARKER_FILES = ("setup.py", "requirements.txt", "pyproject.toml", "setup.cfg", "__init__.py",
                "package.json", "pom.xml", "Cargo.toml", "go.mod", "Gemfile", "Makefile", "CMakeLists.txt")


def labelled_repositories(languages: DataFrame, language: str = settings.PYTHON_LANGUAGE) -> DataFrame:
    """(repo_name, label): names listed exactly once with a non-empty list and
    a non-NULL first name; label 1 when that name is exactly ``language``."""
    per_name = languages.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("n"), F.first(C.first_language("language")).alias("first"))
    return (per_name.where((F.col("n") == 1) & F.col("first").isNotNull())
            .select("repo_name", (F.col("first") == language).cast("int").alias("label")))


def _file_rows(files: DataFrame) -> DataFrame:
    return (files.select("repo_name", "ref", "path", "mode").distinct()
            .select("repo_name", "ref", "mode", C.extension("path").alias("ext"),
                    C.filename("path").alias("name"), C.is_python_path("path").alias("is_py")))


def extension_vocabulary(files: DataFrame, repos: DataFrame, size: int = VOCABULARY_SIZE) -> list[str]:
    """The ``size`` extensions found in the most repositories (a short list)."""
    rows = (_file_rows(files).join(repos, "repo_name", "left_semi")
            .select("repo_name", F.lower("ext").alias("ext")).where(F.col("ext") != "").distinct()
            .groupBy("ext").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("ext")).limit(size).collect())
    return [r["ext"] for r in rows]


def repository_features(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row per repository with file-derived numeric features."""
    rows = _file_rows(files)
    n = F.count(F.lit(1))
    aggs = [n.alias("n_files"),
            F.count_distinct("ref").alias("n_refs"),
            F.count_if(F.col("is_py")).alias("n_py"),
            F.count_if(F.col("mode") == 33261).alias("n_exec")]
    aggs += [F.count_if(F.lower("ext") == e).alias(f"ext_{i}") for i, e in enumerate(vocabulary)]
    aggs += [F.count_if(F.col("name") == m).alias(f"marker_{i}") for i, m in enumerate(MARKER_FILES)]
    per_repo = rows.groupBy("repo_name").agg(*aggs)
    share_cols = ["n_py", "n_exec"] + [f"ext_{i}" for i in range(len(vocabulary))]
    out = per_repo.select(
        "repo_name",
        F.log1p("n_files").alias("log_files"), F.col("n_refs").cast("double").alias("n_refs"),
        *[(F.col(c) / F.col("n_files")).alias(f"share_{c}") for c in share_cols],
        *[(F.col(f"marker_{i}") > 0).cast("double").alias(f"has_marker_{i}") for i in range(len(MARKER_FILES))])
    return out


def evaluation_split(labelled_with_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, evaluation): the last 20% of names in binary order, rounded
    down, are held out.  Names are ranked by a distributed sort, so the
    held-out set never passes through one task or the driver."""
    n = labelled_with_files.count()
    n_eval = int(n * EVALUATION_SHARE)
    ranked = global_rank(labelled_with_files, [F.col("repo_name").desc()], "_from_end")
    held = F.col("_from_end") <= n_eval
    return (ranked.where(~held).drop("_from_end"), ranked.where(held).drop("_from_end"))


def python_repo_classifier(languages: DataFrame, files: DataFrame) -> DataFrame:
    """Train on the labelled repositories outside the held-out names and
    predict the held-out ones: (repo_name, label, predicted)."""
    labelled = labelled_repositories(languages)
    with_files = labelled.join(files.select("repo_name").distinct(), "repo_name", "left_semi")
    train, held_out = evaluation_split(with_files)
    vocabulary = extension_vocabulary(files, train)
    # One grouped pass over the file table serves both training and scoring.
    features = repository_features(files.join(with_files, "repo_name", "left_semi"), vocabulary).checkpoint()
    feature_cols = [c for c in features.columns if c != "repo_name"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    train_set = assembler.transform(train.join(features, "repo_name")).cache()
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES,
                                   maxDepth=DEPTH, seed=SEED).fit(train_set)
    scored = model.transform(assembler.transform(held_out.join(features, "repo_name")))
    return scored.select("repo_name", F.col("label").cast("int"), F.col("prediction").cast("int").alias("predicted"))
