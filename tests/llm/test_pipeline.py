"""The whole corpus pipeline on small tables, which are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, row int, doc string"


def write(spark, folder, docs, labels):
    rows = [(i, text, lang, "web", len(text or ""), "x", 1, "y") for i, text, lang in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def corpus():
    """Two invented languages, one toxic word, near copies, a repeated line, and null and repeated ids."""
    draw = random.Random(3)
    words = {lang: ["".join(draw.choice(letters) for _ in range(5)) for _ in range(150)] for lang, letters in (("aa", "abcdef"), ("bb", "uvwxyz"))}
    text = lambda lang: " ".join(draw.choice(words[lang]) for _ in range(60))
    docs = [(i, text(lang) + (" vilword" * 6 if i % 5 == 0 else ""), lang) for i in range(150) for lang in [("aa", "bb")[i % 2]]]
    labels = [(i, int(i % 5 == 0)) for i in range(120)]
    clean = [(None, text("aa"), None), (None, text("bb"), None), (151, text("aa"), "aa"), (151, text("bb"), "bb")]
    copies = [(160, clean[0][1] + " " + words["aa"][0], None), (161, docs[1][1], "bb")]
    lines = [(170 + i, "a line that two documents share\n" + text("aa"), "aa") for i in range(2)]
    return docs + clean + copies + lines + [(180, None, "aa"), (181, "", None), (182, "12 34", None)], labels


def test_each_stage_removes_what_it_should(spark, corpus, tmp_path):
    docs, labels = corpus
    folder = str(tmp_path)
    write(spark, folder, docs, labels)
    kept, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).checkpoint()
        assert kept.columns == before.columns
        sizes.append(kept.count())
    ids = [r["doc_id"] for r in kept.collect()]
    assert sizes[0] == len(docs) - 3  # texts without letters have no language
    assert not {i for i in ids if i is not None and i < 150 and i % 5 == 0}  # toxic
    assert {i for i in range(150) if i % 5} - {1} <= set(ids) and 151 in ids
    assert ids.count(151) == 2
    assert sizes[3] == sizes[2] - 1 and 160 in ids and ids.count(None) == 1  # one of two near copies goes
    assert kept.where("doc_id = 161").first()["text"] == ""  # its only line stands in an earlier document
    shared = [r["text"] for r in kept.where("doc_id IN (170, 171)").orderBy("doc_id").collect()]
    assert ["share" in text for text in shared] == [True, False]


def test_whole_run_packs_what_is_left(spark, corpus, tmp_path):
    write(spark, str(tmp_path / "full"), *corpus)
    pieces = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    held = {}
    for piece in pieces:
        held[piece["sequence_id"]] = held.get(piece["sequence_id"], 0) + piece["length"]
    assert pieces and max(held.values()) <= 1024
    write(spark, str(tmp_path / "empty"), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).collect() == []
