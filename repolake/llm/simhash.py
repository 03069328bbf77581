"""SimHash fingerprints of documents, and a search for fingerprints close to others.

Terms are pairs of neighbouring words, weighted by how often they occur.  Each term's
hash votes on every bit of the fingerprint, so similar texts get fingerprints
that differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.minhash import shingle_sets
from repolake.llm.text import blocks, fold_ascii, mix, span_hashes, words
from repolake.session import stored

BITS = 128
# Documents of a task that are compared with their successors together.
GROUP = 256


def fingerprints(texts: list[str]) -> np.ndarray:
    """One fingerprint a text, as BITS / 8 bytes; a text without words has only zeros."""
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, block in blocks(pa.array(texts, pa.large_string())):
        starts, ends, firsts = words(block)
        terms, offsets = shingle_sets(span_hashes(fold_ascii(block.chars), starts, ends), firsts, 2)
        bits = np.unpackbits(np.stack((terms, mix(terms + np.uint64(1))), axis=1).view(np.uint8), axis=1)
        for i in np.flatnonzero(np.diff(offsets)).tolist():
            a, b = offsets[i], offsets[i + 1]
            found[row + i] = np.packbits(bits[a:b].sum(axis=0, dtype=np.int32) * 2 > b - a)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of each pair of fingerprints."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _edited(text: str, other: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
NAMES = [column.split()[0] for column in RESULT.split(", ")]


def _compare(ids: list, texts: list[str]) -> list[pa.Array]:
    """Results for all texts but the last, each with the one after it."""
    edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
    own, changed = fingerprints(texts), fingerprints(edited)
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([f.tobytes().hex() for f in own[:-1]], pa.string()),
            pa.array([f.tobytes().hex() for f in changed], pa.string()),
            pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))]


def _sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for a sorted range of documents.  Its last document lacks a
    successor here, so the texts at both ends are passed on."""
    part, first = TaskContext.get().partitionId(), None
    ids: list = []
    texts: list[str] = []

    def rows(columns: list[pa.Array], edge: str | None = None, text: str | None = None) -> pa.RecordBatch:
        n = len(columns[0])
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array([part] * n, pa.int32()), pa.array([edge] * n, pa.string()), pa.array([text] * n, pa.string())],
            [*NAMES, "part", "edge", "text"])

    for batch in batches:
        for i in range(0, len(batch), GROUP):
            ids += batch.column(0).slice(i, GROUP).to_pylist()
            texts += batch.column(1).slice(i, GROUP).to_pylist()
            first = texts[0] if first is None else first
            yield rows(_compare(ids[:-1], texts))
            ids, texts = ids[-1:], texts[-1:]
    if ids:
        for edge, text in (("first", first), ("last", texts[0])):
            yield rows([pa.array(ids, pa.int64()), *(pa.nulls(1, t) for t in (
                pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], edge, text)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield pa.RecordBatch.from_arrays(_compare([doc], [text, following]), NAMES)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and compare it with an edited text and the next document.

    The next document is the one with the next doc_id, and the first one after the last.  The edited
    text has the last half of its characters replaced by as many from the start of the next
    document.  Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint
    (hexadecimal), near_edited and near_next (share of equal bits).

    A null text reads as an empty one.  Null ids come first, and rows that share
    an id follow each other in the order of a hash of their texts.  Other columns are ignored.
    """
    # Spark samples what it ranges by into the driver, so that must not be whole texts.
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = whole.withColumn("mark", F.xxhash64("text")).repartitionByRange("doc_id", "mark")
    done = stored(ranged.sortWithinPartitions("doc_id", "mark").select("doc_id", "text")
                  .mapInArrow(_sorted_range, RESULT + ", part int, edge string, text string"), "fingerprints")
    # The ends of neighbouring ranges meet here: two rows for each task.
    order = Window.orderBy("part")
    parts = done.where("edge = 'first'").select("part", F.min("part").over(Window.partitionBy()).alias("lowest"))
    following = parts.select("part", F.coalesce(F.lead("part").over(order), "lowest").alias("next"))
    last = done.where("edge = 'last'").select("part", "doc_id", "text").join(following, "part")
    first = done.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("next_text"))
    ends = last.join(first, "next").select("doc_id", "text", "next_text").mapInArrow(_edges, RESULT)
    return done.where("edge is null").select(*NAMES).unionByName(ends)


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and an indexed fingerprint that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``.  The bits are cut into radius + 1
    blocks, and there is one table for each block, with that block moved to the front as its key.
    Two fingerprints within the radius agree in one block at least.
    Returns distinct pairs (fingerprint, near) with their ``distance``.
    """
    digits = BITS // 4
    cuts = [i * digits // (radius + 1) for i in range(radius + 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.concat(F.lit(f"{i}:"), F.substring("fingerprint", a + 1, b - a))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
        return df.select("fingerprint").dropna().distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))

    half = lambda name, at: F.conv(F.substring(name, at, digits // 2), 16, -10).cast("long")
    distance = sum((F.bit_count(half("fingerprint", at).bitwiseXOR(half("near", at))) for at in (1, digits // 2 + 1)), F.lit(0))
    return (tables(queries, "fingerprint").join(tables(index, "near"), "key").drop("key")
            .withColumn("distance", distance).where(F.col("distance") <= radius).distinct())
