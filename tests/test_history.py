"""Replayed loads against a plain loop over them; all rows are made up for the tests."""

import datetime as dt
import random

import pytest

from repolake import schemas
from repolake.plans import contributors, datasets, history, repair
from repolake.sources.tables import Sources
from repolake.sources.versioned import VersionedTable
from tests import fixture
from tests.conftest import data_dir

DAY = 86400
EPOCH = dt.date(1970, 1, 1)


def dates_at(feed, repos, load):
    """Repository dates as a load gives them."""
    newest = {}
    for _, delivered, committer, names in feed:
        if delivered <= load and committer and committer[0] is not None:
            for name in names or ():
                newest[name] = max(newest.get(name, committer[0]), committer[0])
    days = {name: sec // DAY for name, sec in newest.items() if name in repos}
    return {name: EPOCH + dt.timedelta(day) for name, day in days.items() if day <= load // DAY}


def drift(feed, repos):
    stored = {}
    loads = sorted({row[1] for row in feed})
    for load in loads:
        mark = max(stored.values(), default=dt.date.min)
        stored |= {name: day for name, day in dates_at(feed, repos, load).items() if day > mark}
    rebuilt = dates_at(feed, repos, loads[-1]) if loads else {}
    return {(name, stored.get(name), rebuilt.get(name)) for name in stored.keys() | rebuilt.keys()}


def made_up(seed, loads=9):
    """Late, future, missing and repeated commits of a few repositories."""
    draw = random.Random(seed)
    rows = []
    for i in range(120):
        load = draw.choice(range(loads)) * 30 * DAY + 40 * DAY
        sec = draw.choice([load - draw.randint(0, 60 * DAY), load + draw.randint(0, 90 * DAY), draw.randint(0, load), None, 10**10])
        names = draw.choice([None, [], [draw.choice("abcdefgh")], [draw.choice("abcdefgh"), draw.choice("abcdefgh"), None]])
        rows.append((str(i), load, draw.choice([None, (sec, 0), (sec, 0), (sec, 0)]), names))
    return rows + rows[:5]


@pytest.mark.parametrize("seed", range(6))
def test_drift_and_history_match_a_loop_over_all_loads(spark, seed):
    feed, repos = made_up(seed), set("abcdefz")
    frame = spark.createDataFrame(feed, schemas.COMMIT_FEED)
    python = spark.createDataFrame([(r,) for r in [*repos, "a"]], "repo_name string")
    assert {tuple(r) for r in history.scheduled_load_drift(frame, python).collect()} == drift(feed, repos)
    rows = history.repo_date_history(frame, python).collect()
    loads = sorted({row[1] for row in feed})
    for load in loads:
        valid = [(r.repo_name, r.last_updated) for r in rows if r.valid_from <= load and (r.valid_to is None or r.valid_to > load)]
        assert sorted(valid) == sorted(dates_at(feed, repos, load).items())
    for row in rows:
        after = [r for r in rows if r.repo_name == row.repo_name and r.valid_from == row.valid_to]
        assert not after or after[0].last_updated != row.last_updated


def test_drift_of_the_given_feed(spark):
    folder = data_dir("odd")
    feed = spark.read.schema(schemas.COMMIT_FEED).parquet(f"{folder}/commit_feed.parquet")
    repos = {r[0][0] for r in feed.selectExpr("repo_name").collect() if r[0]}
    python = spark.createDataFrame([(r,) for r in sorted(filter(None, repos))[::2]], "repo_name string")
    rows = [(r[0], r[1], r[2] and tuple(r[2]), r[3]) for r in feed.collect()]
    expected = drift(rows, {r[0] for r in python.collect()})
    assert {tuple(r) for r in history.scheduled_load_drift(feed, python).collect()} == expected
    assert any(stored != rebuilt for _, stored, rebuilt in expected)


def test_empty_feed(spark):
    empty = spark.createDataFrame([], schemas.COMMIT_FEED)
    python = spark.createDataFrame([("a",)], "repo_name string")
    assert history.scheduled_load_drift(empty, python).collect() == []


def test_bus_factor_with_ties_and_one_huge_repository(spark):
    draw = random.Random(4)
    person = lambda email: None if email == "gone" else ("Dev", email if email != "none" else None, 1, 0)
    rows = [(f"{i}", [], person(draw.choice(["gone", "none", *"pqrstuvwxyz"])), None, "", None,
             ["big/repo"] * draw.randint(1, 2) if i % 3 == 0 else [f"r{draw.randint(0, 9)}", "other"]) for i in range(600)]
    repos = ["big/repo", *(f"r{i}" for i in range(9)), "idle"]
    commits = spark.createDataFrame(rows + rows[:50], schemas.REPO_COMMITS)
    found = contributors.repo_bus_factor(commits, spark.createDataFrame([(r,) for r in [*repos, "r1"]], "repo_name string"))
    expected = set()
    for repo in repos:
        written = {}
        for row in rows:
            if repo in row[6] and row[2] and row[2][1]:
                written[row[2][1]] = written.get(row[2][1], 0) + 1
        sizes = sorted(written.values(), reverse=True)
        if sizes:
            needed = next(k for k in range(1, len(sizes) + 1) if 2 * sum(sizes[:k]) >= sum(sizes))
            expected.add((repo, sum(sizes), len(sizes), needed, sizes[0] / sum(sizes)))
    assert {tuple(r) for r in found.collect()} == expected


def test_repair_corrects_dates_and_rewrites_only_their_buckets(spark, tmp_path):
    tables = fixture.write_tables(spark, str(tmp_path / "raw"))
    src = Sources.read(spark, tables)
    day = lambda number: dt.date(2022, 5, number)
    frame = lambda rows: spark.createDataFrame(rows, schemas.REPO_LAST_UPDATED)
    right = [("a/one", day(1)), ("a/two", day(2)), *((f"r{i}", day(3)) for i in range(40))]
    stored = frame([("a/one", day(9)), ("a/late", day(2)), *right[2:]])
    dates, files = (VersionedTable(spark, str(tmp_path / name), schema, bucket_by="repo_name", buckets=32)
                    for name, schema in (("dates", schemas.REPO_LAST_UPDATED), ("files", schemas.FILE_CONTENTS)))
    dates.write(stored)
    files.write(datasets.repo_file_contents(src.repo_files, src.blob_contents, stored))
    for _ in range(2):
        repair.repair_drifted_tables(dates, files, frame(right), src.repo_files, src.blob_contents)
        assert sorted(map(tuple, dates.read().collect())) == sorted(right)
        expected = datasets.repo_file_contents(src.repo_files, src.blob_contents, frame(right), distinct=True)
        assert sorted(map(str, files.read().collect())) == sorted(map(str, expected.collect()))
    unchanged = {r["folder"] for r in dates.log().where("version = 2").collect()} & {r["folder"] for r in dates.log().where("version = 1").collect()}
    assert unchanged
