"""Declared schemas of the raw inputs and of the tables the jobs publish.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and nested fields it does not need.
"""

from __future__ import annotations

from pyspark.sql import types as T

_PERSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("time_sec", T.LongType()),
    T.StructField("tz_offset", T.LongType()),
])

REPO_LANGUAGES = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("language", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]))),
])

REPO_COMMITS = T.StructType([
    T.StructField("commit", T.StringType()),
    T.StructField("parent", T.ArrayType(T.StringType())),
    T.StructField("author", _PERSON),
    T.StructField("committer", _PERSON),
    T.StructField("subject", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("repo_name", T.ArrayType(T.StringType())),
])

REPO_FILES = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("symlink_target", T.StringType()),
])

BLOB_CONTENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("binary", T.BooleanType()),
])

# Commits as successive loads deliver them, for the history of repository dates.
COMMIT_FEED = T.StructType([
    T.StructField("commit", T.StringType()),
    T.StructField("delivered_sec", T.LongType()),
    T.StructField("committer", T.StructType([T.StructField("time_sec", T.LongType()), T.StructField("tz_offset", T.LongType())])),
    T.StructField("repo_name", T.ArrayType(T.StringType())),
])

SOURCES = {
    "repo_languages": REPO_LANGUAGES,
    "repo_commits": REPO_COMMITS,
    "repo_files": REPO_FILES,
    "blob_contents": BLOB_CONTENTS,
}

# Published tables.
PYTHON_REPOS = T.StructType([T.StructField("repo_name", T.StringType())])

REPO_LAST_UPDATED = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("last_updated", T.DateType()),
])

FILE_CONTENTS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("last_updated", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("binary", T.BooleanType()),
])

LAKE_PARTITIONS = ("year", "month", "date")

LAKE = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("binary", T.BooleanType()),
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("date", T.LongType()),
])

LAKE_DATA = T.StructType([f for f in LAKE.fields if f.name not in LAKE_PARTITIONS])

CHECK_RESULTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failures", T.LongType()),
])

# Rows that broke a check, as JSON.
QUARANTINE = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("row", T.StringType()),
])
