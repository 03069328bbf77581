"""Byte-level BPE encoding and decoding.

The merges run as Spark higher-order functions.  One task stage cuts the texts
into the pieces of the split pattern and numbers the distinct ones.  Spark then
folds the ranked merges over the bytes of each distinct piece.  A second stage
puts the documents' ids together and decodes them.  Everything stays in
the task that read the documents: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.llm.text import Lexicon, Lists, blocks, pieces, span_hashes
from repolake.llm.vocabulary import load_ranks

# Distinct pieces that a task remembers before it starts anew, to bound its memory.
MAX_PIECES = 1_000_000
# Slots of the literal rank map, and how far a token id shifts within a key.
SLOTS, ID_BITS = 262_147, 17
# Stands for the rank of two tokens that don't merge.
NONE = (1 << ID_BITS) - 1


def _homes(a: int, b: int) -> tuple[int, int]:
    """The two slots in which the pair (a, b) may lie."""
    return (31 * a + 65537 * b) % SLOTS, (40503 * a + 7 * b) % SLOTS


def rank_map(ranks: dict[bytes, int]) -> str:
    """SQL of the literal map from each pair of tokens that merge to the merged token's rank.

    Spark searches a map literal from its start, so this one is a flat array
    with two possible slots for each pair (cuckoo hashing).  An entry holds the pair
    and the rank in ID_BITS bits each.  Free slots hold a number that no entry reaches.
    """
    table = [-1] * SLOTS
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is None or b is None:
                continue
            entry, slot = (((a << ID_BITS) + b) << ID_BITS) + rank, _homes(a, b)[0]
            for _ in range(1000):
                entry, table[slot] = table[slot], entry
                if entry < 0:
                    break
                pair = entry >> ID_BITS
                slot = sum(_homes(pair >> ID_BITS, pair % (1 << ID_BITS))) - slot
            else:
                raise ValueError("the rank map is too full")
    return _literal([(1 << 62) if entry < 0 else entry for entry in table], "long")


def _literal(values: list[int], kind: str) -> str:
    return f"from_json('{json.dumps(values, separators=(',', ':'))}', 'array<{kind}>')"


def _entry(a: str, b: str) -> str:
    """SQL for token ``a`` as the fold holds it: above its id stands the rank of its merge with ``b``, or NONE.

    An entry of the map differs from its pair in the rank's bits alone, and any other entry in higher ones.
    """
    first, second = (f"get(rank_map, cast(({a} * {x}L + {b} * {y}L) % {SLOTS} as int)) ^ (({a} * {1 << ID_BITS} + {b}) * {1 << ID_BITS})"
                     for x, y in ((31, 65537), (40503, 7)))
    return f"(least({first}, {second}, {NONE}L) * {1 << ID_BITS} + {a})"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with a value that is computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


# The fold keeps one number for each token: its id, and above it the rank of its merge with the next
# one.  The least number is the next merge, and its rank is the id of the merged token.
_ID = f"% {1 << ID_BITS}"
_NEW = _entry("new", f"(get(s, p + 1) {_ID})")
_MERGE = _let("p", "cast(array_position(s, least) as int)", _let("new", f"shiftright(least, {ID_BITS})", f"""if(p > 1,
    concat(slice(s, 1, p - 2), array({_entry(f"(get(s, p - 2) {_ID})", "new")}, {_NEW}), slice(s, p + 2, size(s))),
    concat(array({_NEW}), slice(s, 3, size(s))))"""))
_START = _let("t", "transform(word, b -> get(byte_ids, b))", f"zip_with(t, slice(t, 2, size(t)), (a, b) -> {_entry('a', 'b')})")
FOLD = f"""aggregate(word, {_START}, (s, _) -> {_let("least", "array_min(s)", f"if(least >= {NONE << ID_BITS}, s, {_MERGE})")},
    s -> transform(s, x -> cast(x {_ID} as int)))"""


def encode_words(ranks: dict[bytes, int], column: str) -> Column:
    """Token ids of each word of ``column``, an array of words that are arrays of bytes.

    The literals are bound to names, so that the plan holds each of them once.
    """
    byte_ids = _literal([ranks[bytes([b])] for b in range(256)], "long")
    each = _let("byte_ids", byte_ids, f"transform({column}, word -> {FOLD})")
    return F.expr(_let("rank_map", rank_map(ranks), each))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its documents, their pieces as numbers,
    and the bytes of the pieces that this task hasn't met before."""
    lexicon = Lexicon()
    for batch in batches:
        for row, block in blocks(batch.column(1)):
            anew = len(lexicon.known) > MAX_PIECES
            lexicon = Lexicon() if anew else lexicon
            starts, firsts = pieces(block)
            ends = np.append(starts[1:], len(block.chars)) if len(starts) else starts
            codes, fresh = lexicon.codes(span_hashes(block.chars, starts, ends))
            words = [block.text[a:b].encode() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]
            sizes = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))
            in_bytes = pa.array(np.frombuffer(b"".join(words), np.uint8).astype(np.int32))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([
                one(batch.column(0).slice(row, block.rows())), one(pa.array(firsts.astype(np.int32))),
                one(pa.array(codes.astype(np.int32))), pa.array([anew]),
                one(pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), in_bytes))],
                ["doc", "firsts", "codes", "anew", "words"])


def _assemble(tokens: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lists(np.uint32)
        for batch in batches:
            for i in range(len(batch)):
                docs, firsts, codes, anew, words = (column[i] for column in batch.columns)
                known = Lists(np.uint32) if anew.as_py() else known
                known.add(words.values.flatten().to_numpy(), words.values.value_lengths().to_numpy())
                ids, offsets = known.gather(codes.values.to_numpy())
                cuts = offsets[firsts.values.to_numpy()].tolist()
                lists = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    docs.values, pa.array([x.tobytes() for x in lists], pa.binary()),
                    pa.array([b"".join(map(tokens.__getitem__, x.tolist())) for x in lists], pa.binary())],
                    ["doc_id", "ids", "decoded"])
    return documents


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, ids (token ids as little-endian unsigned 32-bit integers)
    and decoded (bytes), one row per row of ``docs``.  A null text reads as an
    empty one and has no ids.  Equal ids in ``doc_id``, or null ones, don't matter, and
    other columns are ignored.  The time for one piece grows with
    the square of its length, which only shows on runs of many thousand letters.
    """
    ranks = load_ranks(rank_file)
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    cut = docs.select("doc_id", "text").mapInArrow(
        _cut, "doc array<long>, firsts array<int>, codes array<int>, anew boolean, words array<array<int>>")
    return (cut.withColumn("words", encode_words(ranks, "words"))
            .mapInArrow(_assemble(tokens), "doc_id long, ids binary, decoded binary"))
