"""Pack tokenised documents into training sequences of equal length.

Each task tokenises its own documents and packs them, so no text is shuffled.
A document that fills whole sequences does so at once.  What is left of it
waits with the ends of other documents, and such a batch is spread over windows
by Karmarkar-Karp differencing.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from repolake.llm.text import Lexicon, Lists, blocks, pieces, span_hashes
from repolake.llm.vocabulary import encode_pieces, load_ranks, tiktoken_encoding

# Ends of documents are cut into pieces of at most a quarter of a sequence, and
# so many pieces are spread over windows together.
PARTS, BATCH = 4, 256
# Distinct words that a task remembers before it starts anew, to bound its memory.
MAX_WORDS = 1_000_000
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_equal_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Spread items over ``count`` windows of nearly equal total size.

    Karmarkar-Karp differencing for many ways.  Every item starts as a partial
    partition with one filled window.  The two partial partitions with the
    largest imbalance are merged, the fullest window of one with the emptiest
    of the other, until a single partition is left.  Returns the indexes of
    the items in each window.
    """
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(count, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [i] + [None] * (count - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, held = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = sums + other[::-1]
        held = [(a, b) if b is not None and a is not None else b if a is None else a
                for a, b in zip(held, reversed(more), strict=True)]
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size] - sums[by_size[-1]]
        heapq.heappush(heap, (-int(sums[0]), order, sums, [held[j] for j in by_size.tolist()]))
    return [_items(window) for window in heap[0][3]] if heap else []


def _items(window: tuple | int | None) -> list[int]:
    """The items of a window, which merging has nested in pairs."""
    found, open_pairs = [], [window]
    while open_pairs:
        top = open_pairs.pop()
        if isinstance(top, tuple):
            open_pairs += top
        elif top is not None:
            found.append(top)
    return found


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items in as few windows as differencing fits below ``capacity``: one
    window more whenever the fullest is too full."""
    count = -(-sum(sizes) // capacity)
    while True:
        windows = near_equal_windows(sizes, count)
        if all(sum(sizes[i] for i in window) <= capacity for window in windows):
            return [window for window in windows if window]
        count += 1


def _task(ranks: dict[bytes, int], end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]],
                                                                          Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken_encoding(ranks)
        lexicon, known = Lexicon(), Lists(np.uint32)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def spread(pieces: list[tuple]) -> list[tuple]:
            nonlocal sequence
            rows = []
            for window in pack([piece[2] for piece in pieces], capacity):
                offset = 0
                for i in window:
                    rows.append((*pieces[i], sequence, offset))
                    offset += pieces[i][2]
                sequence += 1
            return rows

        for batch in batches:
            for row, block in blocks(batch.column(1)):
                if len(lexicon.known) > MAX_WORDS:
                    lexicon, known = Lexicon(), Lists(np.uint32)
                starts, firsts = pieces(block)
                ends = np.append(starts[1:], len(block.chars)) if len(starts) else starts
                codes, fresh = lexicon.codes(span_hashes(block.chars, starts, ends))
                known.add(*encode_pieces(encoding, [block.text[a:b] for a, b in
                                                    zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]))
                ids, offsets = known.gather(codes)
                cuts = offsets[firsts].tolist()
                rows = []
                for doc, a, b in zip(batch.column(0).slice(row, block.rows()).to_pylist(), cuts, cuts[1:], strict=False):
                    tokens = np.append(ids[a:b], np.uint32(end_id))
                    whole = len(tokens) // capacity * capacity
                    edges = [*range(0, whole, capacity), *range(whole, len(tokens), capacity // PARTS), len(tokens)]
                    for start, end in zip(edges, edges[1:]):
                        piece = (doc, start, end - start, zlib.crc32(tokens[start:end].tobytes()), len(tokens))
                        if start < whole:
                            rows.append((*piece, sequence, 0))
                            sequence += 1
                        else:
                            waiting.append(piece)
                    if len(waiting) >= BATCH:
                        rows += spread(waiting)
                        waiting = []
                yield _rows(rows)
        yield _rows(spread(waiting))
    return packed


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], list(COLUMNS))


def pack_documents(docs: DataFrame, rank_file: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and ``end_id``; a null text reads
    as an empty one.  Returns one row per piece: doc_id, start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset within the sequence.
    Offsets have no gaps.  Every row of ``docs`` is packed, whether its doc_id is null,
    repeated or unique, and other columns are ignored.  Sequence ids are unique,
    but not consecutive between tasks; an empty table gives no rows.
    """
    schema = ", ".join(f"{name} long" for name in COLUMNS)
    return docs.select("doc_id", "text").mapInArrow(_task(load_ranks(rank_file), end_id, capacity), schema)
