"""The word index against a plain search; the file texts are made up for the tests."""

import re

from repolake.plans import search

TEXTS = {"a": "This should never happen\n# this should\nnever happen", "b": "should_never x1 été never", "c": "", "d": None,
         "e": "This  should:\tnever-happen; This should never Happen"}


def test_phrases_are_found_from_the_index_alone(spark, tmp_path):
    frame = spark.createDataFrame(list(TEXTS.items()), "file_id string, content string")
    index = search.index_table(spark, str(tmp_path / "index"), buckets=8)
    index.write(search.term_positions(frame))
    words = {name: re.findall("[A-Za-z0-9_]+", text or "") for name, text in TEXTS.items()}
    rows = index.read().collect()
    for name, expected in words.items():
        found = sorted((at, r["term"]) for r in rows if r["file_id"] == name for at in r["positions"])
        assert found == list(enumerate(expected))
    for phrase in ("This should never happen", "never", "never never", "été", "x1 t", "", "absent word"):
        terms = re.findall("[A-Za-z0-9_]+", phrase)
        expected = {(name, at) for name, all_terms in words.items() for at in range(len(all_terms))
                    if terms and all_terms[at:at + len(terms)] == terms}
        assert {tuple(r) for r in search.find_phrase(index, phrase).collect()} == expected, phrase
