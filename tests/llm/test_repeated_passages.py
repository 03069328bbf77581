"""Removal of repeated passages against a plain count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from repolake.llm import repeated_passages
from repolake.llm.repeated_passages import remove_repeats, suffix_array

SCHEMA = "doc_id long, text string"


def brute(rows, length):
    """(doc_id, size, removed spans, kept bytes) of each row."""
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(text[at:at + length] for _, text in texts for at in range(len(text) - length + 1))
    for i, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                gone[at + 1:at + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        yield i, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone[1:]) if not g)


def found(frame, length):
    return sorted(((row.doc_id, row.n_bytes, [tuple(span) for span in row.removed], bytes(row.kept))
                   for row in remove_repeats(frame, length).collect()), key=str)


def test_suffix_array():
    draw = np.random.default_rng(5)
    for letters, size in ((1, 40), (2, 300), (4, 2000), (256, 500)):
        data = draw.integers(0, letters, size).astype(np.uint8)
        text = data.tobytes()
        order = suffix_array(data, size).tolist()
        assert order == sorted(range(size), key=lambda at: text[at:])


@pytest.mark.parametrize("forms", [2048, 3])
def test_matches_plain_count(spark, monkeypatch, forms):
    """Shared passages of all lengths around the limit, near copies, runs and odd rows; also where grams are dealt again."""
    monkeypatch.setattr(repeated_passages, "MOST_FORMS", forms)
    monkeypatch.setattr(repeated_passages, "ARRAY_BYTES", 500)
    draw = random.Random(2)
    write = lambda size: "".join(draw.choice("abcdeé ") for _ in range(size))
    shared = [write(60) for _ in range(5)]
    rows = [(i, write(draw.randint(0, 50)) + shared[i % 5][draw.randint(0, 25):draw.randint(30, 60)] + write(draw.randint(0, 50)))
            for i in range(150)]
    base = write(400)
    rows += [(200 + i, base[:at] + "!" + base[at + 1:]) for i, at in enumerate(range(5, 400, 40))]
    rows += [(300, "a" * 90), (301, "ab" * 45 + "c"), (302, None), (None, shared[0]), (None, shared[1]), (303, ""), (304, "x" * 20),
             (305, rows[0][1]), (305, rows[0][1]), (305, "other")]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS one", "'y' AS marks")
    assert found(frame, 20) == sorted(brute(rows, 20), key=str)


def test_empty_table_and_short_texts(spark):
    assert found(spark.createDataFrame([], SCHEMA), 200) == []
    assert found(spark.createDataFrame([(1, "short"), (2, "short")], SCHEMA), 200) == [(1, 5, [], b"short"), (2, 5, [], b"short")]
