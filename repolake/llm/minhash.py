"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash bands are computed for each document.  Every
pair of one band from each collection gives the key of a table, so ``bands``
squared tables need only twice ``bands`` bands.  Documents that share a key are
candidates, and candidates are linked only if their full shingle sets are
similar enough.  Documents with equal sets are treated as one throughout.

Not all pairs of a key's documents are compared.  One of them, the hub, is compared
with all others, which already joins most groups.  Where documents of one key still belong to
different groups, every two of them are compared: first their signatures (a byte of each
MinHash), and where these are close, their full sets.  Many such documents are dealt out in
parts, and each pair of parts meets in a task of its own.  Only links leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.llm.streams import runs
from repolake.llm.text import blocks, fold_ascii, mix, span_hashes, words
from repolake.operators.graph import connected_components
from repolake.session import checkpoint_root, numbered, stored

BANDS, ROWS = 12, 3
# So many documents are compared with as many others at a time.
SMALL = 256
# Documents and shingles that a part of a band holds on average, at most.
PART, PART_SHINGLES = 4096, 4_000_000
# Whom a document meets in its cell: the other part, or its own.
LOW, HIGH, OWN = 0, 1, 2
# Standard deviations that the signatures of a similar pair may fall short of its similarity.
SLACK = 3.5


def shingle_sets(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``size`` neighbouring words as hashes, and where each row's
    start (the total last).  Fewer words form one shingle, no words none."""
    counts = np.diff(firsts)
    taken = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(taken)))
    at = np.arange(offsets[-1]) + np.repeat(firsts[:-1] - offsets[:-1], taken)
    length = np.repeat(np.minimum(counts, size), taken)
    found = np.zeros(len(at), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for step in range(size):
        found = np.where(step < length, mix(found + padded[at + step]), found)
    return found, offsets


def _rows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for row, block in blocks(batch.column(1)):
        starts, ends, firsts = words(block)
        hashes = span_hashes(fold_ascii(block.chars), starts, ends)
        yield (batch.column(0).slice(row, block.rows()), *shingle_sets(hashes, firsts, size))


def _distinct(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in order, with offsets."""
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    # One number holds the row and the high bits of the shingle, and sorts faster than two.
    low = np.uint64(len(offsets).bit_length())
    key = (row << (np.uint64(64) - low)) | (shingles >> low)
    order = np.argsort(key)
    if np.any((np.diff(key[order]) == 0) & (np.diff(shingles[order]) != 0)):
        # Shingles that differ in their low bits alone.
        order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(offsets), dtype=np.uint64))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _signatures(size: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bands of both collections, and the signature, of each document."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for ids, shingles, offsets in _rows(batch, size):
                shingles, offsets = _distinct(shingles, offsets)
                full = np.flatnonzero(np.diff(offsets))
                band = np.tile(np.arange(2 * bands, dtype=np.uint64), (len(full), 1))
                signature = np.zeros((len(ids), len(odd)), np.uint8)
                for i, factor in enumerate(odd if len(full) else ()):
                    # The high half of a product depends on all bits below it.
                    least = np.minimum.reduceat((shingles * factor) ^ (shingles >> np.uint64(32)), offsets[:-1][full])
                    band[:, i // rows] = mix(band[:, i // rows] + least)
                    signature[full, i] = mix(least).astype(np.uint8)
                sizes = np.zeros(len(ids), np.int64)
                sizes[full] = bands
                lists = [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                                  pa.array(np.ascontiguousarray(part).reshape(-1).view(np.int64)))
                         for part in (band[:, :bands], band[:, bands:])]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.diff(offsets)), pa.array(_sums(shingles, offsets).view(np.int64)),
                    pa.array(_sums(mix(shingles), offsets).view(np.int64)), *lists,
                    pa.array([row.tobytes() for row in signature], pa.binary())],
                    ["id", "n_shingles", "set_a", "set_b", "first", "second", "signature"])
    return signed


class _Groups:
    """Groups of documents inside one task, which links join."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, label: int) -> int:
        while (above := self.up.get(label, label)) != label:
            label = above
        return label


def _links(least: float, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between different groups, from documents sorted by cell.

    The full sets of two documents are compared if their signatures agree in ``least`` places and no
    link found before has joined their groups.  So a cell gives fewer links than it has documents.
    """
    def compare(one: tuple, two: tuple, groups: _Groups) -> Iterator[tuple[int, int]]:
        (sides, reps, labels, signs, sets), (other_sides, others, other_labels, other_signs, other_sets) = one, two
        apart = (labels[:, None] != other_labels) & ((sides[:, None] != other_sides) | (other_sides == OWN))
        if one is two:
            apart = np.triu(apart)
        if not apart.any():
            return
        alike = np.zeros(apart.shape, np.int16)
        for sign, other in zip(signs.T, other_signs.T):
            alike += sign[:, None] == other
        src, dst = np.nonzero(apart & (alike >= least))
        for i in np.argsort(-alike[src, dst], kind="stable").tolist():
            a, b = src[i], dst[i]
            low, high = sorted((groups.root(int(labels[a])), groups.root(int(other_labels[b]))))
            size = len(sets[a]) + len(other_sets[b])
            if low != high and 100 * (both := len(np.intersect1d(sets[a], other_sets[b], assume_unique=True))) >= percent * (size - both):
                groups.up[high] = low
                yield int(reps[a]), int(others[b])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, groups = [], _Groups()
        for _, new, run in runs(batches):
            if new:
                before, groups = [], _Groups()
            for at in range(0, len(run), SMALL):
                part = run.slice(at, SMALL)
                signs = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(len(part), -1)
                sets = part.column("shingles")
                offsets, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
                these = (*(part.column(name).to_numpy() for name in ("side", "rep", "label")), signs,
                         [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
                before.append(these)
                found = [link for other in reversed(before) for link in compare(other, these, groups)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["src", "dst"])
    return linked


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, shingles, offsets in _rows(batch, size):
                shingles, offsets = _distinct(shingles, offsets)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))],
                    ["row", "shingles"])
    return listed


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents connected by similar shingle sets.

    Words are runs of other characters than white space, with A-Z lower-cased.
    Two documents are linked if 100 * shared shingles >= ``percent`` * all their
    shingles.  A pair at exactly 80 percent shares a key of the tables with a
    probability of 0.9996, a closer pair with more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that links reach, itself included) and kept (true for one row of
    each component, which has that id).  Documents without words, or with a null text, have no
    shingles and no links.  A null id comes after all others.  Rows that share an id, or
    have none, are documents of their own.  Other columns are ignored, and an empty table gives no rows.
    """
    return _marked(numbered(docs.select("doc_id", "text")), shingle_words, percent, bands, rows).drop("row")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    every = numbered(docs)
    gone = _marked(every, shingle_words, percent, BANDS, ROWS).where(~F.col("kept")).select("row")
    return every.join(gone, "row", "left_anti").select("doc.*")


def _marked(docs: DataFrame, shingle_words: int, percent: int, bands: int, rows: int) -> DataFrame:
    """The result of ``near_duplicates`` for numbered documents, with their numbers in ``row``."""
    checkpoint_root(docs.sparkSession)
    # Null ids come last.
    ids = F.struct(F.col("doc.doc_id").isNull().alias("none"), "doc.doc_id", "row").alias("id")
    signed = stored(docs.select(ids, "doc.text").mapInArrow(
        _signatures(shingle_words, bands, rows), "id struct<none: boolean, doc_id: long, row: long>, n_shingles long, set_a long, "
        "set_b long, first array<long>, second array<long>, signature binary"), "minhash")
    # Equal sets form a class, and the row of its smallest document stands for it.
    classes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min("id").alias("id"), F.min_by(F.struct("first", "second", "signature"), "id").alias("of"))
                     .select("set_a", "set_b", "n_shingles", "id", F.col("id.row").alias("rep"), "of.*"), "minhash-classes")
    members = stored(_members(classes), "minhash-tables")
    # Only the full sets of documents that share a key are ever needed.
    wanted = stored(members.select(F.col("rep").alias("row")).distinct(), "minhash-wanted")
    sets = stored(docs.select("row", "doc.text").join(wanted, "row", "left_semi")
                  .mapInArrow(_sets(shingle_words), "row long, shingles array<long>"), "minhash-sets")

    nodes = classes.select(F.col("rep").alias("node"))
    links = stored(_confirmed(members.where("hub <> rep").select("hub", "rep").distinct(), sets, percent), "minhash-links")
    groups = connected_components(nodes, links)
    # Keys whose documents are not all in the hub's group.
    label = lambda name: groups.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    open_keys = (members.join(label("rep"), "rep").join(label("hub"), "hub").where("rep_label <> hub_label").select("key").distinct())
    hashes, share = 2 * bands * rows, percent / 100
    least = hashes * share - SLACK * (hashes * share * (1 - share)) ** 0.5
    open_docs = (members.join(open_keys, "key", "left_semi").select("band", "rep").distinct().join(label("rep"), "rep")
                 .withColumnRenamed("rep_label", "label").join(classes.select("rep", "signature", "n_shingles"), "rep"))
    more = stored(_cells(open_docs).join(sets.withColumnRenamed("row", "rep"), "rep")
                  .repartition("cell").sortWithinPartitions("cell", "side", "label", "rep")
                  .select("cell", "side", "rep", "label", "signature", "shingles")
                  .mapInArrow(_links(least, percent), "src long, dst long").distinct(), "minhash-links")
    if not more.isEmpty():
        groups = connected_components(nodes, links.unionByName(more))
    return _answer(signed, classes, groups)


def _members(classes: DataFrame) -> DataFrame:
    """Documents of each table key that several share, with the key's hub: key, its first band, rep and hub.

    A key joins a band of the first collection with one of the second.  It is only formed for bands of the first
    that several documents share.  The text that others were copied from shares the
    most bands with them, and makes the best hub.
    """
    banded = classes.select("rep", F.explode("first").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("held")).where("held > 1")
    met = banded.join(shared, "band").groupBy("rep").agg(F.collect_list("band").alias("bands"), F.sum("held").alias("weight"))
    keyed = (classes.select("rep", "second").join(met, "rep").select("rep", "weight", "second", F.explode("bands").alias("band"))
             .select("rep", "weight", "band", F.explode(F.transform("second", lambda other: F.xxhash64("band", other))).alias("key")))
    hubs = (keyed.groupBy("key").agg(F.count("*").alias("held"), F.max(F.struct("weight", -F.col("rep"))).alias("most"))
            .where("held > 1").select("key", (-F.col("most.col2")).alias("hub")))
    return keyed.select("key", "band", "rep").join(hubs, "key")


def _cells(docs: DataFrame) -> DataFrame:
    """Deal the documents of each band out to cells, so that every two of them meet in one.

    A band is split into parts of bounded size, and any two parts share a cell.  Nearly all bands are one part.
    """
    parts = docs.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / PART, F.sum("n_shingles") / PART_SHINGLES)).alias("parts"))
    own, other = F.col("own"), F.col("other")
    return (docs.join(parts, "band").withColumn("own", F.pmod(F.xxhash64("rep"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("cell", F.xxhash64("band", F.least(own, other), F.greatest(own, other)))
            .withColumn("side", F.when(own < other, LOW).when(own > other, HIGH).otherwise(OWN))
            .select("cell", "side", "rep", "label", "signature"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, rep) whose full shingle sets are similar enough, as (src, dst)."""
    first = sets.select(F.col("row").alias("hub"), F.col("shingles").alias("of_hub"))
    second = sets.select(F.col("row").alias("rep"), F.col("shingles").alias("of_rep"))
    both = F.size(F.array_intersect("of_hub", "of_rep"))
    return (pairs.join(first, "hub").join(second, "rep")
            .where(100 * both >= percent * (F.size("of_hub") + F.size("of_rep") - both))
            .select(F.col("hub").alias("src"), F.col("rep").alias("dst")))


def _answer(signed: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = classes.select("set_a", "set_b", "n_shingles", "id", "rep").join(groups.withColumnRenamed("node", "rep"), "rep")
    firsts = labelled.groupBy("label").agg(F.min("id").alias("first"))
    found = (signed.select("id", "set_a", "set_b", "n_shingles")
             .join(labelled.join(firsts, "label").select("set_a", "set_b", "n_shingles", "first"),
                   ["set_a", "set_b", "n_shingles"], "left")
             .select("id", "n_shingles", F.coalesce("first", "id").alias("first")))
    return found.select("id.row", "id.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                        (F.col("id.row") == F.col("first.row")).alias("kept"))
