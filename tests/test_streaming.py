"""Streaming jobs on made-up commit files that arrive in several steps, with
a restart on the same checkpoint: the final tables equal the batch answers."""

import datetime as dt
import os

import pytest

from repolake import schemas
from repolake.plans import datasets
from repolake.sources.tables import Sources
from repolake.sources.versioned import VersionedTable
from repolake.streaming import files as sf
from tests import fixture

AS_OF = dt.date(2023, 6, 1)

# Made-up commit arrivals: four files, with a redelivered row, a late row and a
# future-dated commit that arrives after the repository's other commits.
ARRIVALS = [
    [fixture.commit(1, ["a/one", "a/two"], 1640995199), fixture.commit(2, ["a/one"], 1640995200)],
    [fixture.commit(3, ["a/two", "b/second"], 1648771199), fixture.commit(5, ["a/future"], 1643673600),
     fixture.commit(2, ["a/one"], 1640995200)],                     # a redelivered row
    [fixture.commit(4, ["a/late"], 1648771200), fixture.commit(8, ["a/idle"], None)],
    [fixture.commit(6, ["a/future"], 4102444800),                   # future-dated, arrives last
     fixture.commit(11, ["a/one"], 1600000000)],                    # very late arrival
]


@pytest.fixture()
def setup(spark, tmp_path):
    raw = fixture.write_tables(spark, str(tmp_path / "raw"))
    src = Sources.read(spark, raw)
    repos = datasets.python_repos(src.repo_languages)
    incoming = str(tmp_path / "incoming")

    def arrive(i):
        spark.createDataFrame(ARRIVALS[i], schemas.REPO_COMMITS).coalesce(1).write.mode("append").parquet(incoming)

    return src, repos, incoming, arrive


def run_twice(arrive, start):
    arrive(0)
    arrive(1)
    start().awaitTermination()
    arrive(2)
    arrive(3)
    start().awaitTermination()


def test_batch_that_only_changes_dates_writes_no_body(spark, setup, tmp_path):
    src, _, _, _ = setup
    updater = sf.FileTableUpdater(spark, str(tmp_path / "t"), src.repo_files, src.blob_contents, AS_OF)
    batch = lambda *rows: spark.createDataFrame(rows, "repo_name string, time_sec long")
    day = lambda number: 1640995200 + 86400 * number  # days after 2022-01-01
    bodies = lambda: spark.read.parquet(f"{updater.root}/bodies").count()
    updater(batch(("a/one", day(0)), ("a/two", day(0)), ("a/late", day(0))), 0)
    written = bodies()
    snap = VersionedTable(spark, str(tmp_path / "snap"), schemas.FILE_CONTENTS, bucket_by="repo_name", buckets=4)
    updater.snapshot(snap)
    updater(batch(("a/one", day(3)), ("a/two", day(99999))), 1)
    assert bodies() == written > 0
    updater(batch(("a/one", day(3)), ("a/two", day(99999))), 1)  # the batch is tried again
    updater(batch(("a/future", day(4))), 2)
    assert bodies() > written
    dates = {(r["repo_name"], r["last_updated"].day) for r in updater.read().collect()}
    assert dates == {("a/one", 4), ("a/late", 1), ("a/future", 5)}
    for _ in range(2):
        assert sorted(map(str, updater.read(snap).collect())) == sorted(map(str, updater.read().collect()))
        updater.snapshot(snap)
    assert sorted(map(str, snap.read().collect())) == sorted(map(str, updater.read().collect()))
