"""Properties that hold for any raw tables: generated small tables (with
NULLs, repeats and '\\r\\n' text) go through the build and the reports."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repolake.plans import datasets, reports
from repolake.sources import lake as lake_io
from repolake.sources.tables import Sources
from tests import fixture

REPOS = ["a/x", "a/y", "b/z", "B/z", "c/q.py"]
LINES = ["import os", "import numpy as np\r", "from . import x", "from os import path",
         "    import sys", "important = 1", "# This should never happen", "from the docs",
         "This should never happenThis should never happen", ""]
PATHS = ["setup.py", "pkg/__init__.py", "x.PY", "y.pyc", "readme.md", "dir/a b.py"]
BLOBS = [f"{i:040x}" for i in range(6)]
Q1 = (1640995200, 1648771199)

language = st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(["Python", "python", "C", None]),
                                                   st.one_of(st.none(), st.integers(0, 10))), max_size=3))
commit_row = st.tuples(st.integers(0, 30), st.lists(st.one_of(st.none(), st.sampled_from(REPOS)), max_size=3),
                       st.one_of(st.none(), st.integers(*Q1), st.just(4102444800)))
file_row = st.tuples(st.sampled_from(REPOS), st.sampled_from(["refs/heads/master", "refs/heads/main"]),
                     st.sampled_from(PATHS), st.sampled_from(BLOBS + ["f" * 40]))
blob_row = st.tuples(st.sampled_from(BLOBS),
                     st.one_of(st.none(), st.lists(st.sampled_from(LINES), max_size=6).map("\n".join)),
                     st.one_of(st.none(), st.booleans()))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(langs=st.lists(st.tuples(st.sampled_from(REPOS), language), max_size=8),
       commits=st.lists(commit_row, max_size=12),
       files=st.lists(file_row, max_size=15),
       blobs=st.lists(blob_row, max_size=8, unique_by=lambda b: b[0]))
def test_build_invariants(spark, tmp_path_factory, langs, commits, files, blobs):
    folder = str(tmp_path_factory.mktemp("gen") / uuid.uuid4().hex)
    fixture.write_tables(
        spark, folder, languages=langs,
        commits=[fixture.commit(i, names, t) for i, names, t in commits],
        files=[(r, ref, p, 33188, b, None) for r, ref, p, b in files], contents=blobs)
    src = Sources.read(spark, folder)
    sample = datasets.build_sample(src, dt.date(2023, 6, 1))
    lake = datasets.build_lake_rows(src, dt.date(2023, 6, 1))
    n_lake = lake.count()
    assert sum(r["n_files"] for r in reports.files_by_type(lake).collect()) == n_lake
    assert sum(r["n_files"] for r in reports.files_per_repo(lake).collect()) == n_lake
    imports = datasets.package_imports(lake)
    n_imports = reports.import_count(imports).first()["n_imports"]
    styles = reports.import_style_share(imports).collect()
    assert sum(r["n"] for r in styles) == n_imports
    if styles:
        assert abs(sum(r["pct"] for r in styles) - 100.0) < 1e-9
    written = str(tmp_path_factory.mktemp("lake"))
    lake_io.write_lake(spark, sample, written)
    check = reports.lake_roundtrip_check(sample, lake_io.read_lake(spark, written)).first()
    assert (check["n_sample"], check["n_lake"], check["n_missing"], check["n_extra"]) == (n_lake, n_lake, 0, 0)
    positions = [r["position"] for r in datasets.recent_repos(
        datasets.repo_last_updated(src.repo_commits, datasets.python_repos(src.repo_languages),
                                   dt.date(2023, 6, 1))).collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))
