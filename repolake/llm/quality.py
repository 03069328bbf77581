"""Quality rules for texts: simple counts, and how well a public vocabulary fits.

A vocabulary learned on ordinary prose needs few tokens for prose and many for
noise.  Three figures tell how it fares with a text: characters per token, the share of
tokens that fall back on single bytes, and the entropy of the tokens.  Each
language gets its own bands for them, taken from all its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.llm.minhash import shingle_sets
from repolake.llm.text import Block, Lexicon, Lists, blocks, mix, span_hashes, words
from repolake.session import stored

SYMBOLS = "#*$%&|<>"
REPEATED = 5  # words in a window that counts as repeated if it occurs twice
# Distinct words that a task remembers before it starts anew, to bound its memory.
MEMORY = 1_000_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIGURES = ("chars_per_token", "byte_share", "token_entropy")


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` over each row's part."""
    total = np.concatenate(([0], np.cumsum(marks)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _times_in_row(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs in its row, and whether it is the first of its kind there."""
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    _, first, back, times = np.unique(mix(hashes + mix(row + np.uint64(1))), return_index=True, return_inverse=True,
                                      return_counts=True)
    is_first = np.zeros(len(hashes), bool)
    is_first[first] = True
    return times[back], is_first


def base_counts(block: Block) -> tuple[list[np.ndarray], tuple]:
    """COUNTS for each row of a block, and its words."""
    starts, ends, firsts = found = words(block)
    symbols = np.isin(block.chars, [ord(c) for c in SYMBOLS])
    # Lines end at line breaks and at the end of each text.
    breaks = np.flatnonzero(block.chars == 10)
    line_ends = np.concatenate((breaks, block.offsets[1:]))
    line_row = np.concatenate((np.searchsorted(block.offsets[1:], breaks, "right"), np.arange(block.rows())))
    order = np.lexsort((line_ends, line_row))
    line_ends, line_row = line_ends[order], line_row[order]
    line_starts = block.offsets[:-1][line_row]
    later = np.flatnonzero(line_row[1:] == line_row[:-1]) + 1
    line_starts[later] = line_ends[later - 1] + 1
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = line_starts[worded], line_ends[worded], line_row[worded]
    lines = np.searchsorted(line_row, np.arange(block.rows() + 1))
    _, new_line = _times_in_row(span_hashes(block.chars, line_starts, line_ends), lines)
    # Words that lie in a window which occurs at least twice.
    windows, offsets = shingle_sets(span_hashes(block.chars, starts, ends), firsts, REPEATED)
    times, _ = _times_in_row(windows, offsets)
    row = np.repeat(np.arange(block.rows()), np.diff(offsets))
    at = (firsts[:-1][row] + np.arange(len(windows)) - offsets[:-1][row])[times > 1]
    edges = np.zeros(len(starts) + REPEATED + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEATED, -1)
    return [np.diff(firsts), _per_row(ends - starts, firsts), _per_row(symbols, block.offsets),
            _per_row(~new_line, lines), _per_row(np.cumsum(edges)[:len(starts)] > 0, firsts)], found


def _measure(model: bytes) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        is_byte = np.array([vocabulary.is_byte(i) for i in range(size)])
        lexicon, known = Lexicon(), Lists(np.int32)
        for column in texts:
            columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in (*COUNTS, *FIGURES)]
            for _, block in blocks(column):
                if len(lexicon.known) > MEMORY:
                    lexicon, known = Lexicon(), Lists(np.int32)
                counts, (starts, ends, firsts) = base_counts(block)
                codes, fresh = lexicon.codes(span_hashes(block.chars, starts, ends))
                new = vocabulary.encode([block.text[a:b] for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(),
                                                                         strict=True)], num_threads=1)
                known.add(np.fromiter((i for ids in new for i in ids), np.int32), np.fromiter(map(len, new), np.int64, len(new)))
                tokens, offsets = known.gather(codes)
                offsets = offsets[firsts]
                n = np.maximum(np.diff(offsets), 1)
                times, first = _times_in_row(tokens.astype(np.uint64), offsets)
                entropy = np.log2(n) - _per_row(np.where(first, times * np.log2(np.maximum(times, 1)), 0), offsets) / n
                figures = [counts[1] / n, _per_row(is_byte[tokens], offsets) / n, entropy / np.log2(n + 1)]
                for into, values in zip(columns, [*counts, *figures], strict=True):
                    into.append(values)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64 if name in COUNTS else np.float64))
                 for name, c in zip((*COUNTS, *FIGURES), columns, strict=True)], [*COUNTS, *FIGURES])
    return measured


def apply_rules(docs: DataFrame, vocabulary_file: str, spread: float = 3.0) -> DataFrame:
    """Judge every whole text of ``docs`` by the simple counts and by its language's bands.

    Returns doc_id, lang, the counts (n_words, word_chars, n_symbols, n_dup_lines: lines equal
    to an earlier one, n_repeat_words: words in repeated windows of five), the
    figures (chars_per_token, byte_share, token_entropy as a share of the
    highest possible one), base_failed and kept.

    base_failed: fewer than 10 words, or more than 20 percent of them in repeated windows.
    The others are kept if their figures lie in the bands of their ``lang``
    (null counts as one).  A band ends ``spread`` interquartile ranges outside the quartiles
    of all texts that pass the base rules: below for characters per token and entropy,
    above for bytes.  A null text has no words.  Ids may be null or repeated, and other columns
    are ignored.
    """
    with open(vocabulary_file, "rb") as file:
        measure = _measure(file.read())
    fields = [*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FIGURES)]
    found = F.arrow_udf(measure, ", ".join(fields))(F.coalesce("text", F.lit("")))
    rows = stored(docs.select("doc_id", "lang", found.alias("found")).select("doc_id", "lang", "found.*")
                  .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))),
                  "quality")
    quartiles = [F.percentile_approx(c, [0.25, 0.75]).alias(c) for c in FIGURES]
    bands = rows.where("not base_failed").groupBy("lang").agg(*quartiles)
    reach = lambda c: spread * (F.col(f"b.{c}")[1] - F.col(f"b.{c}")[0])
    inside = ((F.col("r.chars_per_token") >= F.col("b.chars_per_token")[0] - reach("chars_per_token"))
              & (F.col("r.token_entropy") >= F.col("b.token_entropy")[0] - reach("token_entropy"))
              & (F.col("r.byte_share") <= F.col("b.byte_share")[1] + F.greatest(reach("byte_share"), F.lit(0.05))))
    return (rows.alias("r").join(bands.alias("b"), F.col("r.lang").eqNullSafe(F.col("b.lang")), "left")
            .select("r.*", (~F.col("r.base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")))
