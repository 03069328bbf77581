import datetime as dt

from pyspark.sql import functions as F

from repolake.operators.lookup import possible_matches
from repolake.plans.datasets import repo_file_contents


def shuffled_rows(df) -> int:
    """Rows that all shuffles of a query wrote, from the metrics of its plan."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "Exchange":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


def _tables(spark, repos: int):
    rows = spark.range(repos).select(F.concat(F.lit("org/r"), "id").alias("repo_name"), F.concat(F.lit("f"), "id").alias("id"))
    files = rows.select("repo_name", F.lit("refs/heads/master").alias("ref"), F.lit("a.py").alias("path"), "id")
    return files, rows.select("id", F.repeat("id", 400).alias("content"), F.lit(False).alias("binary"))


def test_possible_matches_keep_every_wanted_row_and_few_others(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("name"), "id")
    wanted = rows.where("id % 100 = 0").select("name").union(spark.sql("SELECT CAST(NULL AS STRING)"))
    found = possible_matches(rows, wanted, ["name"])
    assert found.columns == rows.columns
    assert found.where("id % 100 = 0").count() == 1000
    assert found.count() < 1100
    assert possible_matches(rows, wanted.limit(0), ["name"]).isEmpty()


def test_an_update_of_few_repositories_shuffles_only_their_files(spark):
    files, contents = _tables(spark, 20_000)
    dated = spark.createDataFrame([("org/r7", dt.date(2022, 1, 1)), ("org/r8", dt.date(2022, 1, 2))], "repo_name string, last_updated date")
    update = repo_file_contents(files.union(files), contents, dated, distinct=True)
    assert {(r["repo_name"], r["content"]) for r in update.collect()} == {("org/r7", "f7" * 400), ("org/r8", "f8" * 400)}
    assert update.count() == 2
    assert shuffled_rows(update) < 1000
