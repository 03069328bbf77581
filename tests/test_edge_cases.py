"""Exact results of the build and the reports on the made-up edge-case tables."""

import datetime as dt

import pytest

from repolake import schemas, settings
from repolake.plans import build, datasets, jobs, reports
from repolake.sources import lake as lake_io
from repolake.sources.tables import Sources
from tests import fixture
from tests.fixture import H

AS_OF = dt.date(2023, 6, 1)
D = dt.date


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return fixture.write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_python_repos(spark, raw):
    got = rows(jobs.python_repos(spark, raw), "repo_name")
    assert got == [("a/future",), ("a/idle",), ("a/late",), ("a/one",), ("a/two",)]


def test_repo_last_updated(spark, raw):
    got = rows(jobs.repo_last_updated(spark, raw), "repo_name", "last_updated")
    assert got == [("a/late", D(2022, 4, 1)), ("a/one", D(2022, 1, 1)), ("a/two", D(2022, 3, 31))]


def test_file_table_and_sample(spark, raw):
    files = rows(jobs.repo_file_contents(spark, raw), "repo_name", "path")
    assert files == sorted([("a/one", "setup.py"), ("a/one", "pkg/__init__.py"), ("a/one", "logo.png"),
                            ("a/two", "src/setup.py"), ("a/two", "OLD.PY"), ("a/two", "big.py"),
                            ("a/late", "late.py")])
    sample = rows(jobs.sample_file_contents(spark, raw), "path")
    assert len(sample) == 6 and ("late.py",) not in sample


def test_lake_layout(spark, raw, scratch):
    sample = datasets.sample_file_contents(
        datasets.repo_file_contents(*_files_contents(spark, raw), _dated(spark, raw)))
    lake_io.write_lake(spark, sample, scratch)
    day = lake_io.read_lake_day(spark, scratch, 2022, 1, 1)
    assert day.columns == ["file_id", "repo_name", "path", "content", "binary"]
    assert day.count() == 3
    assert lake_io.read_lake_day(spark, scratch, 2022, 3, 31).count() == 3
    assert lake_io.read_lake_day(spark, scratch, 2022, 3, 1).count() == 0
    inv = rows(lake_io.partition_inventory(lake_io.read_lake(spark, scratch)), "year", "month", "date", "n_rows")
    assert inv == [(2022, 1, 1, 3), (2022, 3, 31, 3)]


def _files_contents(spark, raw):
    src = Sources.read(spark, raw)
    return src.repo_files, src.blob_contents


def _dated(spark, raw):
    src = Sources.read(spark, raw)
    return datasets.repo_last_updated(src.repo_commits, datasets.python_repos(src.repo_languages), AS_OF)


def test_reports(spark, raw):
    assert jobs.repo_count(spark, raw).first()["n_repos"] == 2
    assert rows(jobs.files_by_type(spark, raw), "file_type", "n_files") == [("Others", 2), ("Python", 4)]
    styles = {r["import_type"]: (r["n"], r["pct"]) for r in jobs.import_style_share(spark, raw).collect()}
    assert styles == {"import": (5, 62.5), "from": (3, 37.5)}
    phrase = jobs.phrase_count(spark, raw).first()
    assert (phrase["n_files"], phrase["n_occurrences"]) == (1, 2)
    assert rows(jobs.top_filenames(spark, raw), "rank", "filename", "n") == [
        (1, "setup.py", 2), (2, "__init__.py", 1), (3, "big.py", 1)]
    assert rows(jobs.top_packages(spark, raw), "rank", "package_name", "n") == [
        (1, "numpy as np", 2), (2, "os", 2), (3, "os import path", 2), (4, ". import x", 1), (5, "os\r", 1)]
    assert rows(jobs.top_third_party_packages(spark, raw), "rank", "module", "n") == [(1, "numpy", 2)]
    assert rows(jobs.relative_import_share(spark, raw), "n_from", "n_relative") == [(3, 1)]


def test_column_rules(spark):
    from repolake.functions import columns as C
    df = spark.createDataFrame(
        [("a/b/c.py",), (".gitignore",), ("Makefile",), ("x/a.py.bak",), ("Setup.PY",), ("d/.env.local",)], "path string")
    got = {r["path"]: (r["f"], r["e"], r["t"]) for r in df.select(
        "path", C.filename("path").alias("f"), C.extension("path").alias("e"),
        C.file_type("path").alias("t")).collect()}
    assert got["a/b/c.py"] == ("c.py", "py", "Python")
    assert got[".gitignore"] == (".gitignore", "", "Others")
    assert got["Makefile"] == ("Makefile", "", "Others")
    assert got["x/a.py.bak"] == ("a.py.bak", "bak", "Others")
    assert got["Setup.PY"] == ("Setup.PY", "PY", "Others")
    assert got["d/.env.local"] == (".env.local", "local", "Others")
    lines = spark.createDataFrame([("a\nb\n",), ("",), (None,), ("\n",), ("x",)], "c string")
    counts = [r[0] for r in lines.select(C.line_count("c")).collect()]
    assert counts == [2, 0, 0, 1, 1]
    occ = spark.createDataFrame([("aaaa",)], "c string").select(C.occurrences("c", "aa")).first()[0]
    assert occ == 2
    days = spark.createDataFrame([(-1,), (0,), (86399,), (86400,), (None,)], "t bigint")
    assert [r[0] for r in days.select(C.epoch_day("t")).collect()] == [
        D(1969, 12, 31), D(1970, 1, 1), D(1970, 1, 1), D(1970, 1, 2), None]
    assert spark.createDataFrame([(10 ** 15,)], "t bigint").select(C.epoch_day("t")).first()[0] is None
    first = spark.createDataFrame([([("C", 1), ("Python", 2)],), ([],), (None,), ([(None, 1)],)],
                                  "language array<struct<name:string,bytes:bigint>>")
    assert [r[0] for r in first.select(C.first_language()).collect()] == ["C", None, None, None]


def test_second_load_incremental_vs_full(spark, raw, tmp_path):
    """New commits re-date a repository: the incremental load keeps the quirks."""
    layout = build.BuildLayout(str(tmp_path / "build"))
    first = build.full_build(spark, raw, layout.root, AS_OF)
    assert first.passed
    commits = fixture.COMMITS + [fixture.commit(9, ["a/one"], 1648857600),   # 2022-04-02
                                 fixture.commit(10, ["a/two"], 1648814400)]  # noon 2022-04-01
    files = [f if f[2] != "setup.py" else (*f[:4], H["5"], None) for f in fixture.FILES if f[2] != "logo.png"]
    raw2 = fixture.write_tables(spark, str(tmp_path / "raw2"), commits=commits, files=files)
    second = build.full_build(spark, raw2, layout.root, AS_OF)
    assert second.passed
    dated = dict(rows(build.dated_store(spark, layout).read(), "repo_name", "last_updated"))
    assert dated == {"a/one": D(2022, 4, 2), "a/two": D(2022, 3, 31), "a/late": D(2022, 4, 1)}
    table = rows(build.files_store(spark, layout).read(), "repo_name", "path", "file_id", "last_updated")
    assert ("a/one", "setup.py", H["1"], D(2022, 1, 1)) in table
    assert ("a/one", "setup.py", H["5"], D(2022, 4, 2)) in table
    assert ("a/one", "logo.png", H["3"], D(2022, 1, 1)) in table
    assert ("a/one", "pkg/__init__.py", H["2"], D(2022, 4, 2)) in table
    assert len(table) == 8
    full = build.BuildLayout(str(tmp_path / "fresh"))
    build.full_build(spark, raw2, full.root, AS_OF)
    assert build.files_store(spark, full).read().count() == 6


def test_rerun_changes_nothing(spark, raw, tmp_path):
    root = str(tmp_path / "b")
    build.full_build(spark, raw, root, AS_OF)
    lake1 = rows(lake_io.read_lake(spark, build.BuildLayout(root).lake), "file_id", "repo_name", "path", "date")
    build.full_build(spark, raw, root, AS_OF)
    lake2 = rows(lake_io.read_lake(spark, build.BuildLayout(root).lake), "file_id", "repo_name", "path", "date")
    assert lake1 == lake2 and len(lake1) == 6
    assert spark.table(settings.LAKE_TABLE).count() == 6


def test_build_application_exit_codes(spark, raw, tmp_path):
    args = ["--sources", raw, "--root", str(tmp_path / "ok"), "--as-of", "2023-06-01"]
    assert build.main(args) == 0
    assert build.main(args + ["--test-run"]) == 0
    repeated = fixture.LANGUAGES + [("a/two", [("Python", 1)])]  # a repeated repository
    bad = fixture.write_tables(spark, str(tmp_path / "bad"), languages=repeated)
    assert build.main(["--sources", bad, "--root", str(tmp_path / "b"), "--as-of", "2023-06-01"]) == 1


def test_package_pairs_beyond_the_most_widespread(spark):
    """25 packages are in 8 of 200 files each; 'a' and 'b' are in 2 files together, 'a' and 'c' in one."""
    bodies = [f"import wide{i % 25}\n" + {0: "import a\nimport b\n", 1: "import b\nimport a\n", 2: "import a\nimport c\n"}.get(i, "")
              for i in range(200)]
    lake = spark.createDataFrame([(str(i), "r", f"{i}.py", body) for i, body in enumerate(bodies)],
                                 "file_id string, repo_name string, path string, content string")
    assert [tuple(r) for r in reports.top_package_pairs(lake).collect()] == [(1, "a", "b", 2)]


def test_raw_table_reports(spark, raw):
    """Expected rows read off the made-up tables by hand."""
    assert rows(jobs.commits_per_repo(spark, raw), "repo_name", "n_commits") == [
        ("a/future", 2), ("a/idle", 1), ("a/late", 1), ("a/one", 2), ("a/two", 2), ("b/second", 1)]
    assert [r["repo_name"] for r in jobs.hidden_future_repos(spark, raw).collect()] == ["a/future"]
    missing = {r["repo_name"] for r in jobs.python_repos_without_commits(spark, raw).collect()}
    assert missing == {"a/future", "a/idle"}
    assert {r["path"] for r in jobs.dangling_file_ids(spark, raw).collect()} == {"gone.py"}
    first = {r["package_name"]: r["first_month"] for r in jobs.package_first_month(spark, raw).collect()}
    assert first["os"] == first["numpy as np"] == 1 and len(first) == 5
    assert jobs.branch_mix(spark, raw).count() == 2
    assert tuple(jobs.lake_roundtrip_check(spark, raw).first()) == (6, 6, 0, 0)


def test_roundtrip_check_finds_lost_and_added_rows(spark):
    row = ("f", "r", D(2022, 3, 1), "p.py", None, None)
    frame = lambda *table: spark.createDataFrame(table, schemas.FILE_CONTENTS)
    from repolake.sources.lake import lake_rows
    changed = frame(row, (*row[:4], "x", None), (*row[:4], "x", None))
    assert tuple(reports.lake_roundtrip_check(frame(row, row, (*row[:4], "x", None)), lake_rows(changed)).first()) == (3, 3, 1, 1)
