"""Graph jobs against brute-force answers computed in plain Python."""

import random

import pytest

from repolake.operators.graph import chain_depth, connected_components
from repolake.plans import activity
from repolake.sources.tables import Sources
from tests.conftest import data_dir


def brute_families(lists):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in lists:
        names = [n for n in (names or []) if n is not None]
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        for n in group:
            out[n] = (min(group), len(group))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fork_families_match_union_find(spark, folder):
    commits = Sources.read(spark, data_dir(folder)).repo_commits
    expected = brute_families([r["repo_name"] for r in commits.select("repo_name").collect()])
    got = {r["repo_name"]: (r["family"], r["family_size"]) for r in activity.fork_families(commits).collect()}
    assert got == expected


def test_fork_families_long_chain(spark):
    # Made-up commit rows forming a chain r0-r1-...-r40 plus a separate pair.
    from repolake import schemas
    rows = [(f"c{i}", [], None, None, None, None, [f"r{i:02d}", f"r{i + 1:02d}"]) for i in range(40)]
    rows += [("x", [], None, None, None, None, ["z1", "z2", None]), ("y", [], None, None, None, None, None)]
    commits = spark.createDataFrame(rows, schemas.REPO_COMMITS)
    got = {r["repo_name"]: (r["family"], r["family_size"]) for r in activity.fork_families(commits).collect()}
    assert got["r40"] == ("r00", 41) and got["z2"] == ("z1", 2) and len(got) == 43


def test_chain_depth_with_branches_and_missing_parents(spark):
    nodes = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "b"), ("f", "missing"), ("g", "f")],
        "node string, next string")
    got = {r["node"]: r["depth"] for r in chain_depth(nodes).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 2, "f": 0, "g": 1}


def test_first_parent_depth_long_history(spark):
    from repolake import schemas
    rows = [(f"k{i:03d}", [f"k{i - 1:03d}"] if i else [], None, None, None, None, ["r"]) for i in range(300)]
    rows.append(("k299", ["k298"], None, None, None, None, ["r"]))  # a repeated delivery
    depth = {r["commit"]: r["depth"] for r in activity.first_parent_depth(
        spark.createDataFrame(rows, schemas.REPO_COMMITS)).collect()}
    assert len(depth) == 300 and depth["k299"] == 299 and depth["k000"] == 0


@pytest.mark.parametrize("order", ["zigzag", "shuffled"])
def test_components_of_a_long_chain_in_an_unlucky_order(spark, order):
    names = [f"r{i:03d}" for i in range(200)]
    if order == "zigzag":
        chain = names[:1] + [names[i] for i in range(199, 0, -1)]
    else:
        chain = random.Random(5).sample(names, 200)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "s1"]], "node string")
    got = {r["node"]: r["label"] for r in connected_components(nodes, edges).collect()}
    assert got == {**dict.fromkeys(names, "r000"), "s1": "s1"}
