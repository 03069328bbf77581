"""Iterative graph operators as DataFrame loops.

Both loops update every node from the previous state with joins and grouped
minimums, and checkpoint the state each round to the shared checkpoint folder,
so lineage stays short and a lost executor costs at most one round.  The only value brought to the driver per round is a count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(groups: DataFrame, members: str) -> DataFrame:
    """Edges (src, dst) joining each member of an array to the array's
    smallest member.  This connects the same nodes as all pairs would,
    with one edge per member instead of one per pair."""
    clean = groups.select(F.array_distinct(F.filter(F.col(members), lambda x: x.isNotNull())).alias("m"))
    hub = F.array_min("m")
    return (clean.where(F.size("m") >= 1)
            .select(F.explode("m").alias("src"), hub.alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` among them.
    In each round every node with a smaller neighbour hooks onto its smallest one,
    and the trees that this makes shrink to their roots.  Only edges between
    different roots go on to the next round.  A root either takes in a node or hooks
    onto another root one round later, so the number of rounds grows with the
    logarithm of the largest component, whatever the order of its nodes.
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    live = _between(edges).checkpoint()
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hooks = (both.groupBy("src").agg(F.min("dst").alias("up"))
                 .select(F.col("src").alias("node"), F.least("src", "up").alias("root")).checkpoint())
        roots = _roots(hooks)
        labels = _follow(labels, "label", roots).checkpoint()
        live = _between(_follow(_follow(live, "src", roots), "dst", roots)).checkpoint()
    return labels


def _between(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, from the larger to the smaller."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _follow(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes of ``column`` by their roots where they have one."""
    found = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (df.join(found, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).select(*df.columns))


def _roots(hooks: DataFrame) -> DataFrame:
    """Jump each node's root to that root's own until every root is its own root."""
    while True:
        jumped = _follow(hooks.withColumn("before", F.col("root")), "root", hooks).checkpoint()
        hooks = jumped.select("node", "root")
        if jumped.where(F.col("root") != F.col("before")).isEmpty():
            return hooks


def chain_depth(nodes: DataFrame) -> DataFrame:
    """Length of the chain of ``next`` links from every node.

    ``nodes`` has ``node`` and ``next`` (NULL, or a node that may be absent).
    depth = 0 when ``next`` is NULL or names no node, else 1 + depth(next).
    Pointer jumping: each round every unfinished node adds its successor's
    distance and takes its successor's pointer, so chains of length n finish
    in about log2(n) rounds.  Finished nodes are set aside, so each round
    rewrites only the nodes still walking.  Links must not form cycles.
    """
    known = nodes.select("node").distinct()
    state = (nodes.join(known.select(F.col("node").alias("next"), F.lit(True).alias("_hit")), "next", "left")
             .select("node", F.when(F.col("_hit"), F.col("next")).alias("ptr"),
                     F.when(F.col("_hit"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"))
             .checkpoint())
    # Finished nodes, kept as the checkpointed pieces each round produced.
    finished_parts = [state.where(F.col("ptr").isNull()).select("node", "dist")]
    active = state.where(F.col("ptr").isNotNull())

    def finished() -> DataFrame:
        return reduce(DataFrame.unionByName, finished_parts)

    for _ in range(64):
        if active.limit(1).count() == 0:
            return finished().select("node", F.col("dist").alias("depth"))
        # Every node's current (pointer, distance): the walking ones and the finished ones.
        current = active.unionByName(finished().withColumn("ptr", F.lit(None).cast("string")))
        succ = current.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"))
        stepped = (active.join(succ, "ptr", "left")
                   .select("node", F.col("ptr2").alias("ptr"),
                           (F.col("dist") + F.coalesce(F.col("dist2"), F.lit(0))).alias("dist"))
                   .checkpoint())
        finished_parts.append(stepped.where(F.col("ptr").isNull()).select("node", "dist"))
        active = stepped.where(F.col("ptr").isNotNull())
    raise ValueError("the links form a cycle: no chain is long enough for so many rounds")
