"""Repair of conversations whose turns are blank, repeated, missing or out of order.

A repaired conversation alternates between user and assistant, starts with the user
(after one system turn, if any) and ends with the assistant.  Every way to get there is a
path through a lattice: a node is a number of turns read and the role that was last
written, and an edge keeps, re-roles or deletes the next turn or inserts an empty one.
The cheapest path is found from both ends at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.streams import runs

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
# What was written last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Node after an inserted or re-roled turn, which takes the only role that may follow.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# A turn is one byte: its role's place in this text (0 for any other role) and four times its fault.
INITIALS = "?sua"
SOUND, CUT_OFF, COPY, BLANK = range(4)
FAULTS = {"blank": BLANK, "duplicate": COPY, "truncated": CUT_OFF}

REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
            audit string"""


def _after(state: int, initial: int) -> int | None:
    """The node that a kept turn leads to, if its role may follow."""
    if initial == NEXT[state] or (initial, state) == (SYSTEM, START):
        return initial
    return None


def _onward(turns: bytes, node: int) -> Iterator[tuple[str, int, int]]:
    """Edits at a node in the order of their letters, with their costs and the next nodes."""
    read, state = divmod(node, 4)
    if read < len(turns):
        yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * read + NEXT[state]
    if read < len(turns):
        fault, initial = divmod(turns[read], 4)
        if fault <= CUT_OFF:
            extra = TRUNCATED * fault
            if (kept := _after(state, initial)) is not None:
                yield "K", extra, 4 * read + 4 + kept
            yield "R", REROLE + extra, 4 * read + 4 + NEXT[state]


def _back(turns: bytes, node: int) -> Iterator[tuple[int, int]]:
    """Costs of the edits that lead to a node, with the nodes that they come from."""
    read, state = divmod(node, 4)
    for before in range(4):
        for at in (4 * read + before, 4 * read - 4 + before):
            if at >= 0:
                yield from ((cost, at) for _, cost, to in _onward(turns, at) if to == node)


@lru_cache(1 << 14)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost and edits (D, I, K and R in order) that repair these turns.

    Of equally cheap edits, those first in alphabetical order are returned.  Both searches
    go on until no path as cheap as the best can be left, so that all of these have met.
    """
    goals = [4 * len(turns) + START, 4 * len(turns) + ASSISTANT]
    ahead, behind = {START: 0}, dict.fromkeys(goals, 0)
    read, left = {}, {}
    forward, reverse = [(0, START)], [(0, goal) for goal in goals]
    best = DELETE * len(turns)
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        onward = forward[0][0] <= reverse[0][0]
        heap, known, done, other = (forward, ahead, read, behind) if onward else (reverse, behind, left, ahead)
        cost, node = heappop(heap)
        if node in done:
            continue
        done[node] = cost
        best = min(best, cost + other.get(node, best))
        edges = ((c, to) for _, c, to in _onward(turns, node)) if onward else _back(turns, node)
        for step, to in edges:
            if cost + step < known.get(to, cost + step + 1):
                known[to] = cost + step
                heappush(heap, (cost + step, to))

    meets = set()

    def leads(node: int, cost: int) -> bool:
        """Whether a cheapest path goes through the node, reached at this cost."""
        return cost + left[node] == best if node in left else node in meets and read[node] == cost

    # Nodes are taken in the reverse order of their costs, so the ones after them are known.
    for node, cost in reversed(read.items()):
        if any(leads(to, cost + step) for _, step, to in _onward(turns, node)) or (node in goals and cost == best):
            meets.add(node)
    node, cost, letters = START, 0, []
    while not (node in goals and cost == best):
        letter, step, node = next(edit for edit in _onward(turns, node) if leads(edit[2], cost + edit[1]))
        cost += step
        letters.append(letter)
    return best, "".join(letters)


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``REPORT`` for each conversation, from its turns in order."""
    def report(key: int | None, turns: np.ndarray, numbers: np.ndarray) -> tuple:
        fault, initial = np.divmod(turns, 4)
        pair = 4 * initial[:-1] + initial[1:]
        legal = np.isin(pair, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        gaps = int(numbers[-1]) - int(numbers[0]) + 1 - len(np.unique(numbers)) if len(numbers) else 0
        return (key, gaps, *(int((fault == kind).sum()) for kind in FAULTS.values()), int((~legal).sum()),
                *cheapest_edits(turns.tobytes()))

    def rows() -> Iterator[tuple]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        owner = None
        for key, new, run in runs(batches):
            if new and held:
                yield report(owner, *map(np.concatenate, zip(*held, strict=True)))
                held = []
            owner = key
            held.append((run.column("code").to_numpy().astype(np.uint8), run.column("turn").drop_null().to_numpy()))
        if held:
            yield report(owner, *map(np.concatenate, zip(*held, strict=True)))

    yield from _batches(rows(), ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"])


def _batches(rows: Iterator[tuple], names: list[str], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows that start with a conv_id and end with a text, as batches; the others hold numbers."""
    types = [pa.int64()] * (len(names) - 1) + [pa.string()]
    if "audit" in names:
        types[names.index("audit")] = pa.string()
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits that stand before each conversation's turns, and hash the result."""
    class Writer:
        def __init__(self, found: dict):
            self.found, self.at, self.state, self.digest, self.empty = found, 0, START, hashlib.sha256(), True

        def write(self, role: str, text: str) -> None:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

        def insert(self) -> None:
            """Write the empty turns that come next."""
            while self.found["audit"][self.at:self.at + 1] == "I":
                self.state = NEXT[self.state]
                self.write(ROLE[self.state], "")
                self.at += 1

        def turn(self, role: str, text: str) -> None:
            self.insert()
            edit = self.found["audit"][self.at]
            self.at += 1
            if edit != "D":
                self.state = NEXT[self.state] if edit == "R" else INITIALS.index(role[0])
                self.write(ROLE[self.state] if edit == "R" else role, text)

        def row(self) -> tuple:
            self.insert()
            return (*self.found.values(), self.digest.hexdigest())

    def rows() -> Iterator[tuple]:
        writer = None
        for _, new, run in runs(batches):
            turns = zip(run.column("role").to_pylist(), run.column("text").to_pylist(), strict=True)
            if new:
                if writer:
                    yield writer.row()
                writer = Writer(run.column("found")[0].as_py())
                next(turns)
            for role, text in turns:
                writer.turn(role, text)
        if writer:
            yield writer.row()

    yield from _batches(rows(), ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are read
    by their number, nulls first; those that share a number come in an order that their
    role and text fix.  A null role or text counts as one space.  Turns without a conv_id
    form one conversation.  An empty table gives no rows.

    Returns one row per conversation: conv_id; gaps (numbers missing between the lowest and the
    highest); turns that are blank, else duplicate (role and text stood earlier), else truncated
    (not ending in . ! or ?); illegal (neighbours whose roles may not follow each other); cost and
    audit (one letter per edit: Keep, Rerole, Delete, Insert); and the SHA-256 of the
    repaired turns as role:text lines.

    One task reads a conversation's turns in order and never holds their texts.  It holds about
    a hundred bytes per turn while it looks for the edits.
    """
    trimmed = F.rtrim("text", F.lit(BLANKS))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    place = ["conv_id", "turn", "role", "digest"]
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = (F.when(F.col("blank"), BLANK).when(copies > 1, COPY).when(~F.col("ended"), CUT_OFF).otherwise(SOUND))
    initial = F.greatest(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) - 1, F.lit(0))
    found = (rows.select(*place, (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(*".!?").alias("ended"))
             .repartition("conv_id").select(*place, (initial + 4 * fault).alias("code"))
             .sortWithinPartitions(*place, "code").select("conv_id", "turn", "code").mapInArrow(_examine, REPORT))
    # Each conversation's edits travel ahead of its turns.
    edits = found.select("conv_id", F.lit(0).alias("part"), F.struct("*").alias("found"))
    both = edits.unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
            .select("conv_id", "found", "role", "text").mapInArrow(_rewrite, f"{REPORT}, repaired_sha256 string"))
