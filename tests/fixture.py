"""A small set of raw tables, made up for the tests, that covers the edge
cases of the build: first and last day of the window, a future-dated
commit, a repository with only NULL commit times, wrong-case and
second-place Python, empty and NULL language lists, other branches,
case-different suffixes, a missing blob and text with '\\r\\n'."""

from __future__ import annotations

import os

from repolake import schemas

H = {k: (k * 40)[:40] for k in "123459"}


def person(t):
    return None if t is None else ("Dev", "dev@example.org", t, 0)


def commit(i, repos, t):
    return (f"{i:040d}", [], person(t), person(t), "subject", None, repos)


LANGUAGES = [
    ("a/one", [("Python", 10)]),
    ("a/two", [("Python", 10), ("Shell", 5)]),
    ("a/late", [("Python", 10)]),
    ("a/future", [("Python", 10)]),
    ("a/idle", [("Python", 10)]),
    ("b/second", [("C", 10), ("Python", 5)]),
    ("b/lower", [("python", 10)]),
    ("b/empty", []),
    ("b/null", None),
]

COMMITS = [
    commit(1, ["a/one", "a/two"], 1640995199),   # 2021-12-31 23:59:59
    commit(2, ["a/one"], 1640995200),            # 2022-01-01 00:00:00
    commit(3, ["a/two", "b/second"], 1648771199),  # 2022-03-31 23:59:59
    commit(4, ["a/late"], 1648771200),           # 2022-04-01
    commit(5, ["a/future"], 1643673600),         # 2022-02-01
    commit(6, ["a/future"], 4102444800),         # 2100-01-01
    commit(7, [], 1643673600),
    commit(8, ["a/idle"], None),
]

MASTER = "refs/heads/master"
FILES = [
    ("a/one", MASTER, "setup.py", 33188, H["1"], None),
    ("a/one", MASTER, "pkg/__init__.py", 33188, H["2"], None),
    ("a/one", MASTER, "logo.png", 33188, H["3"], None),
    ("a/one", MASTER, "gone.py", 33188, H["9"], None),
    ("a/one", "refs/heads/main", "new.py", 33188, H["1"], None),
    ("a/two", MASTER, "src/setup.py", 33188, H["1"], None),
    ("a/two", MASTER, "OLD.PY", 33188, H["1"], None),
    ("a/two", MASTER, "big.py", 33188, H["4"], None),
    ("a/late", MASTER, "late.py", 33188, H["1"], None),
    ("a/future", MASTER, "f.py", 33188, H["1"], None),
    ("b/second", MASTER, "s.py", 33188, H["1"], None),
]

CONTENTS = [
    (H["1"], "import os\nimport numpy as np\nfrom os import path\n    import sys\n", False),
    (H["2"], "import os\r\nfrom . import x\nimportant = 1\n# This should never happen\n"
             "# This should never happen", False),
    (H["3"], None, True),
    (H["4"], None, False),
    (H["5"], "import re\n", False),
]


def write_tables(spark, folder, languages=LANGUAGES, commits=COMMITS, files=FILES, contents=CONTENTS):
    data = {"repo_languages": languages, "repo_commits": commits,
            "repo_files": files, "blob_contents": contents}
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.SOURCES[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
