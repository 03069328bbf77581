"""Default parameters of the build and of the reports.

Each is a plain argument default of some function; callers may pass other
values.  They describe the standard analysis: Python repositories, the master
branch, the first quarter of 2022 and a 1,000-row cap on test runs.
"""

from __future__ import annotations

import datetime as _dt

# Language a repository must list first to count as a Python repository.
PYTHON_LANGUAGE = "Python"

# Branch whose files make up a repository's file table.
MASTER_REF = "refs/heads/master"

# Inclusive window of repository dates kept in the sample and the lake.
WINDOW_START = _dt.date(2022, 1, 1)
WINDOW_END = _dt.date(2022, 3, 31)

# Row cap of a test run of the sample.
TEST_RUN_ROWS = 1000

# The date the standard build treats as today.
STANDARD_AS_OF = _dt.date(2023, 6, 1)

# Suffix that marks a Python file (case-sensitive).
PYTHON_SUFFIX = ".py"

# The two line prefixes that mark an import line, and the import style each gives.
IMPORT_PREFIX = "import "
FROM_PREFIX = "from "

# Phrase counted by the phrase reports.
NEVER_HAPPEN_PHRASE = "This should never happen"

# Standard-library modules left out of the third-party package ranking.
STDLIB_MODULES = (
    "__future__", "os", "sys", "re", "json", "time", "logging", "typing",
    "collections", "pathlib", "itertools", "functools", "subprocess",
    "datetime", "math", "random", "unittest", "argparse", "csv", "shutil",
    "threading", "asyncio", "dataclasses", "abc", "copy", "hashlib", "socket",
    "struct", "tempfile", "glob", "pickle", "io", "enum", "uuid",
)

# Catalog tables that hold the raw tables, where a build reads them by name.
CATALOG_TABLES = {"repo_languages": "languages", "repo_commits": "commits", "repo_files": "files", "blob_contents": "contents"}

# Name of the catalog table over the lake.
LAKE_TABLE = "repo_lake"

# Buckets of the stored tables.  A load rewrites whole buckets, so more of them save
# work as tables grow; each should still fill a file of some hundred megabytes.
FILE_TABLE_BUCKETS = 64
DATE_TABLE_BUCKETS = 8
