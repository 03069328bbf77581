"""Vectorised text helpers for use inside Spark tasks.

A task receives Arrow batches.  ``blocks`` cuts a text column into blocks of about a
quarter of a million characters, so that memory stays small whatever the batch
holds; one longer text forms a block of its own.  Inside a block all texts lie
in one array of code points, and words are (start, end) positions in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BLOCK_CHARS = 1 << 18

# Odd multiplier of the rolling hash, and the constants of the 64-bit finaliser.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Block:
    """Texts of consecutive rows: ``text`` joined, ``chars`` as code points,
    ``offsets`` where each row's text starts and the last one ends."""

    def __init__(self, texts: pa.Array):
        self.offsets = np.concatenate(([0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False),
                                                      dtype=np.int64)))
        self.text = "".join(texts.to_pylist())
        self.chars = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)

    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, limit: int = BLOCK_CHARS) -> Iterator[tuple[int, Block]]:
    """Yield (index of the first row, block) over a text column; null reads as empty."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, Block(column.slice(first, last - first))
        first = last


def fold_ascii(chars: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other character."""
    return chars + np.uint32(32) * ((chars - np.uint32(65)) < 26)


@lru_cache(1)
def _lower_table() -> np.ndarray:
    """Lower case of every code point, where that is a single one too."""
    return np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


def lower(chars: np.ndarray) -> np.ndarray:
    return _lower_table()[chars]


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words ``[^\\x20\\x09-\\x0D]+``: starts, ends, and each row's first word
    (with the number of words last)."""
    inside = np.ones(len(block.chars) + 1, bool)
    inside[:-1] = (block.chars != 32) & ((block.chars - np.uint32(9)) > 4)
    inside[-1] = False
    return _spans(inside, block.offsets)


def letter_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of letters, in the form of ``words``."""
    inside = np.zeros(len(block.chars) + 1, bool)
    inside[:-1] = character_classes()[block.chars] == LETTER
    return _spans(inside, block.offsets)


def _spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    at_row = offsets[:-1]
    opens[at_row] = inside[at_row]
    closes = inside[:-1] & ~inside[1:]
    row_ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    closes[row_ends] = inside[row_ends]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    valid = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    every = valid.tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, np.uint8)
    for name, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for run in regex.finditer(name, every):
            table[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where the usual split pattern of byte-level vocabularies cuts the texts:

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    Returns the starts of all pieces (which cover every character) and each
    row's first piece.  A piece is a run of one character class.  The last
    white space before other text stands apart, and joins it if it is a blank.
    """
    chars, n = block.chars, len(block.chars)
    row_start = np.zeros(n + 1, bool)
    row_start[block.offsets] = True
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64)
    kind = character_classes()[chars]
    cut = row_start.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    cut[n] = True
    run = np.flatnonzero(cut)
    first, last = run[:-1], run[1:]
    space = (kind[first] == SPACE) & ~row_start[last]
    joins = last[space & (chars[last - 1] == 32)]
    cut[last[space] - 1] = True
    cut[joins] = False
    # Contractions: a lone apostrophe that starts a piece takes one or two letters.
    lone = first[(last - first == 1) & (chars[first] == 39) & cut[first] & ~row_start[last]]
    padded = np.concatenate((chars, np.zeros(2, np.uint32)))
    one, two = padded[lone + 1], padded[lone + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    pair &= ~row_start[np.minimum(lone + 2, n)]
    for these, length in ((lone[short], 2), (lone[pair], 3)):
        cut[these + 1] = False
        cut[these + length] = True
    starts = np.flatnonzero(cut[:n])
    return starts, np.searchsorted(starts, block.offsets)


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def span_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of chars[start:end] for every span; equal text, equal hash,
    in every process."""
    size = max(BLOCK_CHARS, 1 << int(len(chars)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Lexicon:
    """Numbers distinct words in the order in which a task first meets them."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}

    def codes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of every hash, and for each new code the place of its first hash."""
        distinct, place, back = np.unique(hashes, return_index=True, return_inverse=True)
        get, size = self.known.get, len(self.known)
        found = np.fromiter((get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        fresh = np.flatnonzero(found < 0)
        found[fresh] = np.arange(size, size + len(fresh))
        self.known.update(zip(distinct[fresh].tolist(), found[fresh].tolist(), strict=True))
        return found[back], place[fresh]


class Lists:
    """Lists of numbers end to end in one array, gathered again by their index."""

    def __init__(self, dtype: type = np.uint32):
        self.flat, self.offsets, self.count = np.zeros(1024, dtype), np.zeros(1024, np.int64), 0

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        """Append lists, given end to end with their sizes."""
        used = self.offsets[self.count]
        self.flat = _room(self.flat, used + len(flat))
        self.offsets = _room(self.offsets, self.count + len(sizes) + 1)
        self.flat[used:used + len(flat)] = flat
        self.offsets[self.count + 1:self.count + len(sizes) + 1] = used + np.cumsum(sizes)
        self.count += len(sizes)

    def gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists with these indexes end to end, and where each starts (the total last)."""
        first = self.offsets[codes]
        sizes = self.offsets[codes + 1] - first
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.flat[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)], ends


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """The same array, or a larger copy if it is too small."""
    if size <= len(values):
        return values
    return np.concatenate((values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)))
