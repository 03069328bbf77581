"""Versioned tables, checks that stop a build, delta validation, the lake's
layout, compaction, export and catalog registration."""

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repolake import schemas, settings
from repolake.operators import incremental, quality
from repolake.plans import build, datasets, jobs
from repolake.sources import lake as lake_io
from repolake.sources import versioned
from repolake.sources.tables import Sources
from repolake.sources.versioned import ConflictError, VersionedTable, obsolete_versions
from tests import fixture
from tests.test_lookup import shuffled_rows

AS_OF = dt.date(2023, 6, 1)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return fixture.write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def test_unfinished_version_stays_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.REPO_LAST_UPDATED)
    df = spark.createDataFrame([("a", dt.date(2022, 1, 1))], schemas.REPO_LAST_UPDATED)
    assert not table.exists()
    df.write.parquet(f"{table.root}/v=1-stopped")  # files of a write that never committed
    assert not table.exists()
    assert table.write(df) == 1 and table.write(df.union(df)) == 2
    df.write.parquet(f"{table.root}/v=3-stopped")
    assert table.current_version() == 2 and table.read().count() == 2
    names = set(os.listdir(table.root))
    assert {"_log", "v=1-stopped", "v=3-stopped"} <= names and len(names) == 5


def test_delta_with_bad_keys_is_rejected(spark):
    bad = spark.createDataFrame([("a", None), (None, None)], schemas.REPO_LAST_UPDATED)
    with pytest.raises(incremental.DeltaKeyError):
        incremental.check_delta_keys(bad, ["repo_name"], unique=True)
    repeated = spark.createDataFrame([("a", None), ("a", None)], schemas.REPO_LAST_UPDATED)
    with pytest.raises(incremental.DeltaKeyError):
        incremental.check_delta_keys(repeated, ["repo_name"], unique=True)
    incremental.check_delta_keys(repeated, ["repo_name"], unique=False)


def test_upsert_keeps_other_rows_and_repeats(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", 3)], "k string, v int")
    delta = spark.createDataFrame([("b", 20), ("b", 20), ("d", 4)], "k string, v int")
    got = sorted(tuple(r) for r in incremental.upsert_by_key(target, delta, ["k"], distinct_delta=True).collect())
    assert got == [("a", 1), ("b", 20), ("c", 3), ("d", 4)]
    empty = spark.createDataFrame([], "k string, v int")
    assert incremental.newer_than_mark(target.withColumnRenamed("v", "last_updated"),
                                       empty.withColumnRenamed("v", "last_updated")).count() == 4


def test_failed_checks_stop_the_build(spark, tmp_path):
    languages = fixture.LANGUAGES + [("a/one", [("Python", 1)])]  # a repeated repository
    raw = fixture.write_tables(spark, str(tmp_path / "raw"), languages=languages)
    root = str(tmp_path / "b")
    result = build.full_build(spark, raw, root, AS_OF)
    assert not result.passed
    failed = [(r["model"], r["column_name"], r["rule"], r["failures"]) for r in result.checks if r["failures"]]
    assert failed == [("python_repos", "repo_name", "unique", 1)]
    layout = build.BuildLayout(root)
    assert not lake_io.lake_table(spark, layout.lake).exists()
    assert not os.path.exists(layout.export)


def test_not_null_checks_count_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("a", dt.date(2022, 1, 1))], schemas.REPO_LAST_UPDATED)
    out = quality.run_checks({"repo_last_updated": df},
                             {"repo_last_updated": quality.TableChecks(["repo_name", "last_updated"], ["repo_name"])})
    got = {(r["column_name"], r["rule"]): r["failures"] for r in out.collect()}
    assert got == {("repo_name", "unique"): 1, ("repo_name", "not_null"): 1, ("last_updated", "not_null"): 2}
    with pytest.raises(quality.QualityCheckError):
        quality.enforce(out)


def test_lake_replace_compact_register_export(spark, raw, tmp_path):
    src = Sources.read(spark, raw)
    sample = datasets.build_sample(src, AS_OF)
    root = str(tmp_path / "lake")
    lake_io.write_lake(spark, sample, root)
    lake_io.write_lake(spark, sample.where(F.col("path") != "big.py"), root)
    lake = lake_io.read_lake(spark, root)
    assert lake.count() == 5
    assert [f.dataType.simpleString() for f in lake.schema.fields][-3:] == ["bigint"] * 3
    folders = sorted(os.listdir(lake_io.lake_table(spark, root).current_path()))
    assert "year=2022" in folders
    months = sorted(os.listdir(os.path.join(lake_io.lake_table(spark, root).current_path(), "year=2022")))
    assert months == ["month=1", "month=3"]
    lake_io.compact_lake(spark, root)
    inv = lake_io.partition_inventory(lake_io.read_lake(spark, root)).collect()
    assert all(r["n_files"] == 1 for r in inv) and sum(r["n_rows"] for r in inv) == 5
    first = lake_io.register_lake_table(spark, root, "edge_lake")
    again = lake_io.register_lake_table(spark, root, "edge_lake")
    assert first.count() == again.count() == 5
    assert [f.dataType.simpleString() for f in again.schema.fields][-3:] == ["bigint"] * 3
    export = str(tmp_path / "export")
    lake_io.export_parquet(spark, sample, export)
    assert lake_io.export_parquet(spark, sample, export).count() == 6


def test_sample_cap_is_repeatable(spark, raw):
    sample = datasets.build_sample(Sources.read(spark, raw), AS_OF)
    capped = [(r["repo_name"], r["path"]) for r in datasets.cap_sample(sample, 4).collect()]
    assert capped == sorted(capped) and len(capped) == 4
    assert capped[0] == ("a/one", "logo.png")


def test_recent_repos_positions_over_many_partitions(spark):
    rows = [(f"r{i:04d}", dt.date(2022, 1, 1) + dt.timedelta(days=i % 37)) for i in range(2000)]
    df = spark.createDataFrame(rows, schemas.REPO_LAST_UPDATED).repartition(13)
    got = [(r["position"], r["repo_name"]) for r in datasets.recent_repos(df).collect()]
    expected = sorted(rows, key=lambda x: (-x[1].toordinal(), x[0]))
    assert sorted(got) == [(i + 1, name) for i, (name, _) in enumerate(expected)]
    assert settings.LAKE_TABLE


def test_read_part_file_matches_its_share_of_the_lake(spark, raw, tmp_path):
    from collections import Counter
    sample = datasets.build_sample(Sources.read(spark, raw), AS_OF)
    root = str(tmp_path / "lake")
    lake_io.write_lake(spark, sample, root)
    lake = lake_io.read_lake(spark, root)
    path = lake_io.lake_data_files(lake).agg(F.min("file_path")).first()[0]
    part = lake_io.read_part_file(spark, path)
    assert part.columns == ["file_id", "repo_name", "path", "content", "binary"]
    expected = Counter(tuple(r) for r in lake.where(F.col("_metadata.file_path") == path)
                       .select(*part.columns).collect())
    assert Counter(tuple(r) for r in part.collect()) == expected and sum(expected.values()) > 0


def test_each_declared_check_fires_alone(spark):
    good = {
        "python_repos": [("a/one",), ("a/two",)],
        "repo_last_updated": [("a/one", dt.date(2022, 1, 1)), ("a/two", dt.date(2022, 2, 1))],
        "repo_file_contents": [("f1", "a/one", dt.date(2022, 1, 1), "x.py", "import os\n", False)],
        "sample_file_contents": [("f1", "a/one", dt.date(2022, 1, 1), "x.py", "import os\n", False)],
    }
    shapes = {"python_repos": schemas.PYTHON_REPOS, "repo_last_updated": schemas.REPO_LAST_UPDATED,
              "repo_file_contents": schemas.FILE_CONTENTS, "sample_file_contents": schemas.FILE_CONTENTS}

    def frames(bad_model=None, bad_rows=None):
        return {m: spark.createDataFrame(bad_rows if m == bad_model else rows, shapes[m])
                for m, rows in good.items()}

    for model, df in frames().items():
        kept, broken = quality.set_aside(df, model)
        assert kept.count() == len(good[model]) and broken.isEmpty()
    clean = {(r["model"], r["column_name"], r["rule"]): r["failures"]
             for r in quality.run_checks(frames()).collect()}
    assert len(clean) == 14 and not any(clean.values())
    for model, spec in quality.STANDARD_CHECKS.items():
        names = shapes[model].fieldNames()
        for column in spec.not_null:
            i = names.index(column)
            rows = [tuple(None if j == i else v for j, v in enumerate(good[model][0]))] + good[model][1:]
            out = {(r["model"], r["column_name"], r["rule"]): r["failures"]
                   for r in quality.run_checks(frames(model, rows)).collect()}
            assert {k for k, v in out.items() if v} == {(model, column, "not_null")}
            kept, broken = quality.set_aside(frames(model, rows)[model], model)
            assert [tuple(r)[:3] for r in broken.collect()] == [(model, column, "not_null")] and kept.count() == len(rows) - 1
        for column in spec.unique:
            rows = good[model] + [good[model][0]]
            out = {(r["model"], r["column_name"], r["rule"]): r["failures"]
                   for r in quality.run_checks(frames(model, rows)).collect()}
            assert {k for k, v in out.items() if v} == {(model, column, "unique")}
            kept, broken = quality.set_aside(frames(model, rows)[model], model)
            assert [tuple(r)[:3] for r in broken.collect()] == [(model, column, "unique")] * 2 and kept.count() == len(rows) - 2


def dates(spark, *rows):
    return spark.createDataFrame([(name, dt.date(2022, 1, day)) for name, day in rows], schemas.REPO_LAST_UPDATED)


def data_files(table, version=None):
    return {r[0] for r in table.read(version).select("_metadata.file_path").distinct().collect()}


def test_load_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.REPO_LAST_UPDATED, bucket_by="repo_name", buckets=16)
    table.write(dates(spark, *((f"r{i}", 1) for i in range(200))))
    full = dates(spark, ("r7", 5), ("new", 5))
    build.load_keyed(table, lambda stored: incremental.newer_than_mark(full, stored), ["repo_name"], unique_keys=True)
    assert {tuple(r) for r in table.read().collect()} == {(f"r{i}", dt.date(2022, 1, 5 if i == 7 else 1)) for i in range(200)} | {
        ("new", dt.date(2022, 1, 5))}
    touched = table.buckets_of(full)
    before, after = data_files(table, 1), data_files(table, 2)
    assert len(before) == len(after) == 16 and len(before - after) == len(touched) <= 2
    assert table.read(1).where("last_updated > '2022-01-01'").isEmpty()
    assert table.superseded().isEmpty()  # the current version still shares most of the first folder
    table.write(full)
    assert sorted((r["version"], r["n_rows"]) for r in table.superseded().collect()) == [(1, 200), (2, 201)]


def test_second_of_two_writers_fails_and_can_retry(spark, tmp_path):
    one, two = (VersionedTable(spark, str(tmp_path / "t"), schemas.REPO_LAST_UPDATED, bucket_by="repo_name", buckets=4)
                for _ in range(2))
    one.write(dates(spark, ("a", 1)))
    base = two.current_version()
    one.write(dates(spark, ("a", 2)))
    with pytest.raises(ConflictError):
        two.write(dates(spark, ("a", 3)), base=base)
    assert one.read().first()["last_updated"].day == 2
    tries = []

    def newer(stored):
        tries.append(stored.count())
        if len(tries) == 1:  # another load commits while this one computes its rows
            one.write(dates(spark, ("a", 2), ("b", 4)))
        return incremental.newer_than_mark(dates(spark, ("c", 9)), stored)

    table = build.load_keyed(two, newer, ["repo_name"], unique_keys=True)
    assert sorted((r[0], r[1].day) for r in table.collect()) == [("a", 2), ("b", 4), ("c", 9)] and tries == [1, 2]


def test_empty_delta_keeps_all_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.REPO_LAST_UPDATED, bucket_by="repo_name")
    table.write(dates(spark))
    assert table.read().isEmpty()
    full = dates(spark, ("a", 1))
    for _ in range(2):
        build.load_keyed(table, lambda stored: incremental.newer_than_mark(full, stored), ["repo_name"], unique_keys=True)
    assert table.current_version() == 3 and table.read().count() == 1


def test_build_from_the_catalog_sets_rows_aside(spark, tmp_path):
    """A repeated repository, and a file without a binary flag: both end in quarantine, and the build goes on."""
    languages = fixture.LANGUAGES + [("a/two", [("Python", 1)])]
    contents = [(i, text, None if i == fixture.H["2"] else flag) for i, text, flag in fixture.CONTENTS]
    raw = Sources.read(spark, fixture.write_tables(spark, str(tmp_path / "raw"), languages=languages, contents=contents))
    for name, table in settings.CATALOG_TABLES.items():
        getattr(raw, name).createOrReplaceTempView(table)
    root = str(tmp_path / "b")
    args = ["--catalog", "--root", root, "--as-of", "2023-06-01", "--start", "2022-01-01", "--end", "2022-12-31", "--table", "clean_lake"]
    assert build.main(args) == 1
    root = args[2] = str(tmp_path / "c")
    assert build.main([*args, "--set-aside"]) == 0
    assert sorted((r["repo_name"], r["path"]) for r in spark.table("clean_lake").collect()) == [
        ("a/late", "late.py"), ("a/one", "logo.png"), ("a/one", "setup.py")]
    broken = VersionedTable(spark, build.BuildLayout(root).quarantine, schemas.QUARANTINE).read().collect()
    assert sorted(tuple(r)[:3] for r in broken) == [("python_repos", "repo_name", "unique")] * 2 + [
        ("repo_file_contents", "binary", "not_null")]
    assert '"path":"pkg/__init__.py"' in broken[-1]["row"] or '"path":"pkg/__init__.py"' in "".join(r["row"] for r in broken)


def test_obsolete_folders_can_go(spark, tmp_path):
    """Tables copied without the listed folders read the same."""
    tables = {name: VersionedTable(spark, str(tmp_path / "all" / name), schemas.REPO_LAST_UPDATED, bucket_by="repo_name", buckets=4)
              for name in ("one", "two")}
    for table in tables.values():
        table.write(dates(spark, ("a", 1), ("b", 1), ("c", 1), ("d", 1)))
        table.write(dates(spark, ("e", 2)), buckets=table.buckets_of(dates(spark, ("e", 2))))
    assert obsolete_versions(tables).isEmpty()
    tables["two"].write(dates(spark, ("f", 3)))
    listed = obsolete_versions(tables).collect()
    assert sorted((r["dataset"], r["run"]) for r in listed) == [("two", 1), ("two", 2)]
    gone = {os.path.basename(r["folder"]) for r in listed}
    shutil.copytree(tmp_path / "all", tmp_path / "copy", ignore=lambda folder, names: gone & set(names))
    for name, table in tables.items():
        copy = VersionedTable(spark, str(tmp_path / "copy" / name), schemas.REPO_LAST_UPDATED, bucket_by="repo_name")
        assert sorted(copy.read().collect()) == sorted(table.read().collect())


def test_stored_jobs_replace_what_they_stored(spark, raw):
    for _ in range(2):
        assert jobs.repo_last_updated(spark, raw).count() == 3
        assert jobs.export_sample_parquet(spark, raw).count() == jobs.date_partitioned_lake(spark, raw).count() == 6
    stored = jobs.stored_tables(spark, raw)
    store = build.dated_store(spark, stored)
    assert store.current_version() == 2 and store.read().count() == 3
    assert lake_io.read_lake(spark, stored.lake).count() == 6


def test_long_contents_are_stored_once_for_many_files(spark, scratch):
    """Thirty made-up contents of 70,000 characters, each shared by ten files, beside short and missing ones."""
    text = F.expr("concat_ws('', transform(sequence(1, 1100), i -> sha2(concat(id % 30, '-', i), 256)))")
    files = spark.range(330).select(
        F.concat(F.lit("f"), F.col("id") % 30).alias("file_id"), F.concat(F.lit("r"), F.col("id") % 7).alias("repo_name"),
        F.lit(dt.date(2022, 1, 5)).alias("last_updated"), F.concat(F.lit("p"), F.col("id") % 310).alias("path"),
        F.when(F.col("id") < 300, text).when(F.col("id") < 315, F.lit("short")).alias("content"), F.lit(False).alias("binary"))
    files = files.unionByName(files.where("path = 'p5'")).checkpoint()
    short = lambda df: Counter(map(tuple, df.withColumn("content", F.md5("content")).collect()))
    store = versioned.VersionedTable(spark, scratch, schemas.FILE_CONTENTS, bucket_by="repo_name", buckets=1)
    store.write(files)
    assert short(store.read()) == short(files)
    assert sum(os.path.getsize(p) for p in glob.glob(f"{scratch}/v=*/**/*.parquet", recursive=True)) < 5_000_000
    assert versioned.packed(files, "repo_name").count() < files.select("repo_name", "file_id").distinct().count() + 40
    assert short(versioned.distinct_files(files)) == short(files.distinct())
    gone = files.where("repo_name = 'r3' OR path IN ('p5', 'p7')")
    assert short(versioned.without(files, gone, ["repo_name", "path"])) == short(files.join(gone, ["repo_name", "path"], "left_anti").select(files.columns))


def test_load_leaves_files_of_other_repositories_where_they_lie(spark, tmp_path):
    """Files share contents, one row is repeated, and paths and contents may be NULL."""
    keys = ["file_id", "repo_name", "path"]
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.FILE_CONTENTS, bucket_by="repo_name", buckets=2)
    rows = spark.range(8000).selectExpr(
        "concat('f', id div 4 % 50) AS file_id", "concat('r', id div 20) AS repo_name", "DATE'2022-01-01' AS last_updated",
        "if(id % 100 = 3, NULL, concat('p', id)) AS path", "if(id div 4 % 50 = 9, NULL, repeat(concat('x', id div 4 % 50), 600)) AS content",
        "false AS binary")
    first = rows.unionByName(rows.where("path = 'p500'"))
    newer = rows.where("repo_name IN ('r7', 'r8') AND path != 'p141'").withColumn("last_updated", F.lit(dt.date(2022, 1, 5)))
    table.write(first)
    build.load_keyed(table, lambda stored: incremental.newer_than_mark(newer, stored), keys, unique_keys=False)
    short = lambda df: Counter(tuple(r) for r in df.withColumn("content", F.md5("content")).collect())
    assert short(table.read()) == short(first.join(newer, keys, "left_anti").select(first.columns).unionByName(newer))
    assert [r["n"] for r in table.log().groupBy("version").agg(F.sum("n_rows").alias("n")).orderBy("version").collect()] == [8001, 8001]
    near, stay = table.read_for_update(1, [0, 1], newer, keys)
    assert near.count() < 20 and near.count() + stay.count() == table.read(1, packed=True).count() > 1900
    assert shuffled_rows(stay) < 100
