"""Removal of passages that stand anywhere else, found with suffix arrays.

A string of ``length`` bytes that occurs twice is a repeat.  To find repeats without moving
every suffix of the corpus, each such string is dealt to one of its short substrings (a gram), chosen
by content alone, so equal strings meet at equal grams.  Neighbouring strings mostly share their gram
and travel as one stretch of text:

* Most stretches whose gram stands nowhere else are done with.
* Stretches that are equal as a whole are repeats throughout.  Only their hashes are compared.
* For grams with different stretches, one of each form goes into a suffix array, where
  repeats stand side by side.
* A gram with very many forms is dealt again by longer grams.  The last of these is as long as the
  string itself.

Suffixes are sorted in two stages: those smaller than their successor directly, all others by
scanning the sorted ones bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.llm.streams import runs
from repolake.llm.text import BLOCK_CHARS, span_hashes
from repolake.session import stored

LENGTH = 200
# Gram lengths as shares of the string's length, tried one after the other.
GRAMS = (0.2, 0.6, 1)
# A gram with more forms than this is dealt again, and so many bytes share a suffix array.
MOST_FORMS, ARRAY_BYTES = 2048, 1 << 20
STRETCH = "one long, two long, gram long, form long, start int, width int, held int"


def _bytes_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a column of texts or bytes: first row, the bytes end to end, and where each row starts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_CHARS, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + sizes, sizes)


def _choose(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the least hash in each window of so many; of equal ones, the first."""
    least = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut texts into stretches whose strings share a gram.

    Of stretches that one text holds several times, the first stands for all; the strings of the others
    are surely repeats, and come without a gram.
    """
    def found(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = _ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
        if not len(starts):
            return tuple(np.zeros((6, 0), np.int64))
        every = np.arange(len(data) - gram + 1)
        hashes = span_hashes(data, every, every + gram)
        place = _choose(hashes, length - gram + 1)[starts]
        cut = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        width = np.diff(np.append(cut, len(starts)))
        first, grams = starts[cut], hashes[place[cut]]
        forms = span_hashes(data, first, first + width + length - 1)
        row = np.searchsorted(offsets, first, "right") - 1
        order = np.lexsort((first, forms, grams, row))
        same = [part[order] for part in (row, grams, forms)]
        new = np.ones(len(order), bool)
        new[1:] = np.any([part[1:] != part[:-1] for part in same], axis=0)
        lead = np.flatnonzero(new)
        held = np.diff(np.append(lead, len(order)))
        lead, again = order[lead], np.sort(order[~new])
        # Join the repeats that follow each other.
        joined = np.ones(len(again), bool)
        joined[1:] = (first[again[1:]] != first[again[:-1]] + width[again[:-1]]) | (row[again[1:]] != row[again[:-1]])
        at = np.flatnonzero(joined)
        sizes = np.add.reduceat(width[again], at) if len(at) else at
        return (np.append(row[lead], row[again[at]]), np.append(grams[lead], np.zeros(len(at), np.uint64)).view(np.int64),
                np.append(forms[lead], np.zeros(len(at), np.uint64)).view(np.int64),
                np.append(first[lead], first[again[at]]), np.append(width[lead], sizes), np.append(held, np.zeros(len(at), int)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in _bytes_of(batch.column("text")):
                row, gram_hash, form, start, width, held = found(data, offsets)
                keys = [batch.column(name).take(pa.array(at + row)) for name in ("one", "two")]
                none = held == 0
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(gram_hash, mask=none), pa.array(form, mask=none),
                     *(pa.array(part.astype(np.int32)) for part in (start - offsets[row], width, held))],
                    ["one", "two", "gram", "form", "start", "width", "held"])
    return cut


def _words(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number, which sorts like them."""
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[at].reshape(-1).view(">u8").astype(np.uint64)


def _sort_directly(padded: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, as long as some are tied."""
    word = _words(padded, at)
    order = np.argsort(word, kind="stable")
    at, word = at[order], word[order]
    group = np.concatenate(([0], np.cumsum(word[1:] != word[:-1])))
    slots = np.arange(len(at))
    for offset in range(8, depth, 8):
        sizes = np.bincount(group)
        tied = sizes[group] > 1
        slots, group = slots[tied], group[tied]
        if not len(slots):
            break
        word = _words(padded, at[slots] + offset)
        order = np.lexsort((word, group))
        at[slots] = at[slots[order]]
        word, group = word[order], group[order]
        group = np.concatenate(([0], np.cumsum((word[1:] != word[:-1]) | (group[1:] != group[:-1]))))
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least."""
    if not len(data):
        return np.zeros(0, np.int64)
    padded = np.concatenate((data, np.zeros(depth + 8, np.uint8)))
    # A suffix is smaller than its successor if the first byte that differs from its own is greater.
    ends = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    rises = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(ends, prepend=-1))
    direct = _sort_directly(padded, np.flatnonzero(smaller), depth) if smaller.any() else np.zeros(0, np.int64)
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    done = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)):
        bucket, front = [], np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        while len(front):
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[data[front] == byte]
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        done.append(bucket)
        # What stands before a suffix of this bucket, if greater, is next in its own bucket.
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[data[part[0]]].append(part)
    return np.concatenate(done)


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of these strings of ``length`` bytes equal another of them."""
    wanted = np.full(len(data), -1)
    wanted[starts] = np.arange(len(starts))
    order = suffix_array(data, length)
    order = order[wanted[order] >= 0]
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    # Common prefixes of neighbours, as long as they agree.
    alike = np.arange(len(order) - 1)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        alike = alike[_words(padded, order[alike] + offset) == _words(padded, order[alike + 1] + offset)]
    repeated = np.zeros(len(starts), bool)
    repeated[wanted[order[alike]]] = repeated[wanted[order[alike + 1]]] = True
    return repeated


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the repeats among stretches that come sorted by their gram."""
    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        texts = table["text"].combine_chunks().cast(pa.large_binary())
        sizes = pc.binary_length(texts).to_numpy()
        firsts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        count = sizes - length + 1
        hit = repeated_starts(data, _ranges(firsts, count), length)
        row = np.repeat(np.arange(len(sizes)), count)
        # Runs of repeats within one stretch.
        edge = np.append(True, row[1:] != row[:-1])
        opens = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
        closes = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False)))
        begin = np.cumsum(count) - count
        return pa.RecordBatch.from_arrays(
            [table["gram"].combine_chunks().take(pa.array(row[opens])), table["form"].combine_chunks().take(pa.array(row[opens])),
             pa.array((opens - begin[row[opens]]).astype(np.int32)), pa.array((closes - opens + 1).astype(np.int32))],
            ["one", "two", "start", "width"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, new, run in runs(batches):
            if new and size >= ARRAY_BYTES:
                yield search(held)
                held, size = [], 0
            held.append(run)
            size += pc.sum(pc.binary_length(run.column("text"))).as_py()
        if held:
            yield search(held)
    return compared


def _repeats(texts: DataFrame, length: int, grams: tuple[float, ...]) -> DataFrame:
    """Starts of repeated strings as ranges (one, two, start, width) for texts with the key (one, two)."""
    gram = max(int(grams[0] * length), 1)
    stretches = stored(texts.select("one", "two", "text").mapInArrow(_stretches(length, gram), STRETCH), "stretches")
    several = stretches.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("held").alias("all")).where("all > 1")
    met = stored(stretches.join(several.select("gram"), "gram"), "stretches-met")
    forms = met.groupBy("gram", "form").agg(F.sum("held").alias("all"), F.min(F.struct("one", "two", "start", "width")).alias("at"))
    counts = forms.groupBy("gram").agg(F.count("*").alias("forms")).where("forms > 1")
    wanted = (forms.join(counts, "gram").groupBy("at.one", "at.two")
              .agg(F.collect_list(F.struct("gram", "form", "all", "forms", "at.start", "at.width")).alias("wanted")))
    cut = F.transform("wanted", lambda x: F.struct(x.gram.alias("gram"), x.form.alias("form"), x.all.alias("all"), x.forms.alias("forms"),
                                                   F.substring("text", x.start + 1, x.width + length - 1).alias("text")))
    # Texts with the same key are equal.  All their forms occur again, so it does no harm that these come twice.
    shown = stored(texts.select("one", "two", F.col("text").cast("binary").alias("text")).join(wanted, ["one", "two"])
                   .select(F.inline(cut)), "forms")
    few = (shown.where(F.col("forms") <= MOST_FORMS).repartition("gram").sortWithinPartitions("gram")
           .select("gram", "form", "text").mapInArrow(_compare(length), "one long, two long, start int, width int"))
    many = shown.where(F.col("forms") > MOST_FORMS)
    if not many.isEmpty():
        few = few.unionByName(_repeats(many.select(F.col("gram").alias("one"), F.col("form").alias("two"), "text"), length, grams[1:]))
    # Forms that occur again as a whole need no comparison.
    whole = forms.where("all > 1").select("gram", "form", F.lit(0).alias("first"), F.col("at.width").alias("size"))
    parts = few.select(F.col("one").alias("gram"), F.col("two").alias("form"), F.col("start").alias("first"), F.col("width").alias("size"))
    marks = met.join(whole.unionByName(parts), ["gram", "form"]).select("one", "two", (F.col("start") + F.col("first")).alias("start"),
                                                                      F.col("size").alias("width"))
    return marks.unionByName(stretches.where("gram IS NULL").select("one", "two", "start", "width"))


def _removed(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the marked strings out of each text."""
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in _bytes_of(batch.column("text")):
                rows = len(offsets) - 1
                marks = pc.fill_null(batch.column("marks").slice(at, rows), [])
                counts = pc.list_value_length(marks).to_numpy()
                flat = marks.flatten()
                start = flat.field("start").to_numpy() + np.repeat(offsets[:-1], counts)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + flat.field("width").to_numpy() + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                before = np.append(False, gone[:-1])
                first_of_row = np.zeros(len(data) + 1, bool)
                first_of_row[offsets] = True
                opens = np.flatnonzero(gone & (~before | first_of_row[:-1]))
                closes = np.flatnonzero(gone & (~np.append(gone[1:], False) | first_of_row[1:])) + 1
                row = np.searchsorted(offsets, opens, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(opens - offsets[row]), pa.array(closes - offsets[row])], ["start", "end"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, offsets), pa.int32()), spans)
                kept = np.append(0, np.cumsum(~gone))[offsets]
                cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, rows), pa.array(np.diff(offsets)), lists,
                                                  cut.cast(pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
    return removed


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts anywhere else.

    ``docs`` has doc_id and text; other columns are ignored.  Texts count as UTF-8, and strings never
    cross from one text into the next.  The other place may be in the same text and may overlap.  All
    strings are judged on the texts as given, so every copy of a passage goes, the first included.

    Returns one row per row of ``docs``: doc_id, n_bytes (of the whole text), removed (the spans removed,
    as start and end) and kept (all other bytes, which may begin or end within a character).  A null text
    counts as empty.  Rows may share an id or have none.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("one"),
                        F.xxhash64("text", "doc_id", F.lit(1)).alias("two"))
    marks = (_repeats(texts, length, GRAMS).groupBy("one", "two")
             .agg(F.collect_list(F.struct("start", "width")).alias("marks")))
    return (texts.join(marks, ["one", "two"], "left").select("doc_id", "text", "marks")
            .mapInArrow(_removed(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))
