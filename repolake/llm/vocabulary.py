"""Public byte-level vocabularies: rank files and their encodings."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import tiktoken

# How texts are cut before bytes are merged.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def load_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token in a file of lines 'base64(token) rank'."""
    lines = Path(path).read_bytes().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_pieces(encoding: tiktoken.Encoding, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces of the split pattern end to end, and their sizes.

    Pieces go through the encoder as one text with a line break after each,
    since a line break never changes how other pieces are cut.  White space
    is encoded by itself.
    """
    line_break = encoding.encode_ordinary("\n")[0]
    ids = np.array(encoding.encode_ordinary("".join(t + "\n" for t in texts if not t.isspace())), np.uint32)
    breaks = np.flatnonzero(ids == line_break)
    parts = iter(np.split(ids, breaks + 1))
    lists = [np.array(encoding.encode_ordinary(t), np.uint32) if t.isspace() else next(parts)[:-1] for t in texts]
    return (np.concatenate(lists) if lists else ids), np.fromiter(map(len, lists), np.int64, len(lists))
