"""The repository classifier reaches 80% held-out accuracy."""

from pyspark.sql import functions as F

from repolake.plans import jobs
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    df = jobs.python_repo_classifier(spark, data_dir("sf0.1"))
    assert df.columns == ["repo_name", "label", "predicted"]
    row = df.agg(F.count("*").alias("n"),
                 F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")).first()
    assert row["n"] >= 100
    assert row["acc"] >= 0.8


def test_held_out_names_are_the_last_fifth(spark):
    root = data_dir("sf0.01")
    from repolake.plans import classifier
    from repolake.sources.tables import Sources
    src = Sources.read(spark, root)
    labelled = classifier.labelled_repositories(src.repo_languages)
    with_files = labelled.join(src.repo_files.select("repo_name").distinct(), "repo_name", "left_semi")
    names = sorted((r["repo_name"] for r in with_files.collect()), key=lambda s: s.encode("utf-8"))
    expected = set(names[len(names) - int(len(names) * 0.2):]) if int(len(names) * 0.2) else set()
    got = {r["repo_name"] for r in jobs.python_repo_classifier(spark, root).collect()}
    assert got == expected
