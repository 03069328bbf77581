"""Language identification, words first.

A known word is scored by its logarithmic frequency in each language.  An unseen
word falls back on the longest character n-grams that are known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.sampling import draw
from repolake.llm.text import Lexicon, blocks, letter_runs, lower, span_hashes
from repolake.session import stored

UNKNOWN = "und"
LONGEST = 5
# Labelled texts of each language that a model is fitted on, and the words and n-grams that it
# keeps, of which each language has an equal share.
MAX_ROWS, MAX_WORDS, MAX_GRAMS = 1_000, 100_000, 100_000
# A language with fewer texts is taken to have at least half of its words in common with new ones.
FEW_ROWS = 20
# So many words of a text are taken as known, since a few unknown ones prove little.
SPARE = 4
# Distinct words that a task remembers before it starts anew, to bound its memory.
MEMORY = 1_000_000


class Table:
    """Rows of one matrix by name."""

    def __init__(self, names: list[str], rows: np.ndarray):
        self.place, self.rows = {name: i for i, name in enumerate(names)}, rows

    def get(self, name: str) -> np.ndarray | None:
        place = self.place.get(name)
        return None if place is None else self.rows[place]


@dataclass
class Model:
    """Logarithmic frequency in each language of known words and of n-grams.

    ``unseen`` is that of a word which a language lacks, and ``usual`` the share of
    a language's words that its other texts hold too.
    """
    languages: list[str]
    words: "Table"
    grams: "Table"
    unseen: np.ndarray
    usual: np.ndarray

    def seen(self, word: str) -> np.ndarray:
        """Which languages have the word."""
        known = self.words.get(word)
        return np.zeros(len(self.languages), bool) if known is None else known > self.unseen + 1

    def score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f"<{word}>"
        for n in range(LONGEST, 0, -1):
            found = [p for i in range(len(marked) - n + 1) if (p := self.grams.place.get(marked[i:i + n])) is not None]
            if found:
                return self.grams.rows[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of texts (kind 2), of words (kind 1) and of the n-grams of distinct words (kind 0) by
    language, and for words in how many texts they are."""
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for language in set(languages.tolist()):
            found, held = Counter(), Counter()
            for _, block in blocks(batch.column(0).filter(pa.array(languages == language))):
                starts, ends, firsts = letter_runs(block)
                words = [block.text[a:b].lower() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                found.update(words)
                for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
                    held.update(set(words[a:b]))
            marked = [f"<{word}>" for word in found]
            grams = Counter(word[i:i + n] for word in marked for n in range(1, LONGEST + 1)
                            for i in range(len(word) - n + 1))
            for kind, these in ((2, {"": int((languages == language).sum())}), (1, found), (0, grams)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([kind] * len(these), pa.int32()), pa.array([language] * len(these), pa.string()),
                    pa.array(these.keys(), pa.string()), pa.array(these.values(), pa.int64()),
                    pa.array([held[g] if kind == 1 else 0 for g in these], pa.int64())],
                    ["kind", "lang", "gram", "n", "held"])


def train(labelled: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit a model on the columns ``text`` and ``lang``.

    At most about ``max_rows`` different texts of each language are used, so a rare language is
    learned however large the table is.  Rows with a null text or language are ignored.
    """
    rows = draw(labelled.select("text", "lang").dropna(), max_rows, "lang")
    counts = stored(rows.mapInArrow(_count, "kind int, lang string, gram string, n long, held long")
                    .groupBy("kind", "gram", "lang").agg(F.sum("n").alias("n"), F.sum("held").alias("held")), "language-counts")
    sizes = {(r["kind"], r["lang"]): r["n"] for r in counts.where("kind > 0").groupBy("kind", "lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(lang for kind, lang in sizes if kind == 1)
    tables: list[Table] = []
    unseen, usual = (np.zeros(len(languages)) for _ in range(2))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    for kind, size in ((1, MAX_WORDS), (0, MAX_GRAMS)):
        these = counts.where(F.col("kind") == kind)
        top = these.withColumn("place", place).where(F.col("place") <= max(1, size // max(1, len(languages)))).select("gram").distinct()
        kept = these.join(top, "gram", "left_semi").select("gram", "lang", "n", "held").toArrow()
        names = pc.unique(kept["gram"]).sort()
        at = (pc.index_in(kept["gram"], names).to_numpy(), pc.index_in(kept["lang"], pa.array(languages, pa.string())).to_numpy())
        table, held = (np.zeros((len(names), len(languages)), np.float32) for _ in range(2))
        table[at], held[at] = kept["n"].to_numpy(), kept["held"].to_numpy()
        total = table.sum(axis=0) + 0.1 * len(table) + 1
        tables.append(Table(names.to_pylist(), np.log((table + 0.1) / total).astype(np.float32)))
        if kind == 1:
            unseen = np.log(0.1 / total)
            usual = (table * (held > 1)).sum(axis=0) / np.array([sizes[1, lang] for lang in languages])
            usual = np.where(np.array([sizes[2, lang] for lang in languages]) < FEW_ROWS, np.maximum(usual, 0.5), usual)
    return Model(languages, *tables, unseen, usual)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score and familiar (0 to 1) to every row of ``docs``, from its whole text.

    ``score`` compares the languages of the model with each other, and is near 1 for nearly every
    long text.  ``familiar`` tells whether the text is in one of them at all: it is the share of its words
    that the predicted language has, relative to what is usual there.  They replace columns of the same names, and all other columns stay.  A text
    that is null or has no letter gets ``und`` with 0 for both, and so does every text if
    the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, familiar double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, lexicon = shared.value, Lexicon()
        names = np.array([*model.languages, UNKNOWN], object)
        table, seen = np.zeros((0, len(model.languages)), np.float32), np.zeros((0, len(model.languages)), bool)
        for column in texts:
            chosen, sure, familiar = [np.zeros(0, object)], [np.zeros(0)], [np.zeros(0)]
            for _, block in blocks(column):
                if len(lexicon.known) > MEMORY:
                    lexicon, table, seen = Lexicon(), table[:0], seen[:0]
                starts, ends, firsts = letter_runs(block)
                codes, fresh = lexicon.codes(span_hashes(lower(block.chars), starts, ends))
                new = [block.text[a:b].lower() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]
                if new:
                    table = np.concatenate((table, np.array([model.score(w) for w in new], np.float32).reshape(len(new), -1)))
                    seen = np.concatenate((seen, np.array([model.seen(w) for w in new], bool).reshape(len(new), -1)))
                best, score = _decide(table[codes], firsts, len(model.languages))
                chosen.append(names[best])
                sure.append(score)
                familiar.append(_familiar(seen, codes, firsts, best, model.usual))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(chosen), pa.string()), pa.array(np.concatenate(sure)),
                                              pa.array(np.concatenate(familiar))], ["lang_pred", "score", "familiar"])

    found = predict(F.coalesce("text", F.lit("")))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "familiar")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), found.alias("found"))
    return rows.select("row.*", "found.*")


def _decide(scores: np.ndarray, firsts: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's best language and its share of the likelihood."""
    best, score = np.full(len(firsts) - 1, languages), np.zeros(len(firsts) - 1)
    full = np.flatnonzero(np.diff(firsts))
    if len(full) and languages:
        total = np.add.reduceat(scores.astype(np.float64), firsts[:-1][full])
        likely = np.exp(total - total.max(axis=1, keepdims=True))
        best[full], score[full] = likely.argmax(axis=1), likely.max(axis=1) / likely.sum(axis=1)
    return best, score


def _familiar(seen: np.ndarray, codes: np.ndarray, firsts: np.ndarray, best: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Known words of each row in its best language, relative to the usual share."""
    found, counts = np.zeros(len(best)), np.diff(firsts)
    full = np.flatnonzero(counts)
    if len(full) and len(usual):
        known = np.add.reduceat(seen[codes, np.repeat(best, counts)].astype(np.int64), firsts[:-1][full])
        found[full] = np.minimum(1, (known + SPARE) / (usual[best[full]] * counts[full] + SPARE))
    return found
