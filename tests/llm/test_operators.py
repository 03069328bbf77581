"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repolake.llm import (byte_bpe, language_id, line_dedup, minhash, packing, quality, sharding, simhash, toxicity, warc)
from repolake.llm.text import character_classes
from repolake.llm.vocabulary import load_ranks, tiktoken_encoding
from repolake.session import scratch_dir

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines, odd characters, and one long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))).replace(" a", "\n") for _ in range(150)]
    for i in range(40):
        parts = texts[i].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += texts[:20] + [None, "", "\n\n", " ", "a", "It's  'll\t\n x", "The LINE is here \nand so on", "\tthe line IS here", "z" * 500,
                           "long " * 30_000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with other columns, whose names the operators use themselves."""
    return (spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
            .withColumns({"doc": F.lit(1), "key": F.lit("x"), "label": F.lit(2), "n_lines": F.lit(None).cast("int"),
                          "lang": F.lit(None).cast("string")}))


def test_shards_hold_equal_bytes_and_whole_groups(docs, rows):
    found = sharding.shard_by_size(docs.where("length(text) < 1000 or text is null"), 4).collect()
    held, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        held[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        groups[r["text_crc32"]].add(r["shard"])
        assert r["text_crc32"] == zlib.crc32((rows[r["doc_id"]][1] or "").encode())
    assert max(held.values()) - min(held.values()) < 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(g) == 1 for g in groups.values())


def test_shards_divide_a_hot_text(spark):
    hot = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    counts = [r["count"] for r in sharding.shard_by_size(hot, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.1 * min(counts)


def test_lines_stay_in_the_first_document(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    for r in line_dedup.dedup_lines(docs).collect():
        lines = (rows[r["doc_id"]][1] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_lines_with_null_and_repeated_ids(spark):
    shared = "a line that many share"
    table = [(1, shared), (None, f"{shared}\nonly in the first"), (None, "only in the second\nonly in the first"),
             (None, "only in the third"), (5, f"{shared}\nfive has this"), (5, "five has that\nfive has this")]
    found = line_dedup.dedup_lines(spark.createDataFrame(table, "doc_id long, text string").coalesce(1)).collect()
    assert Counter((r["doc_id"], r["text"], r["n_dropped"]) for r in found) == Counter([
        (1, shared, 0), (None, "only in the first", 1), (None, "only in the second", 1), (None, "only in the third", 0),
        (5, "five has this", 1), (5, "five has that", 1)])


def test_byte_bpe_matches_the_library_and_decodes(docs, rows):
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken_encoding(load_ranks(file))
    found = byte_bpe.encode(docs, file).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r["doc_id"]][1] or ""
        assert np.frombuffer(r["ids"], np.uint32).tolist() == encoding.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_packing_covers_every_token_once(docs, rows):
    file = vocabulary("byte_bpe_50k.tiktoken")
    encoding = tiktoken_encoding(load_ranks(file))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.coalesce(1), file).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in rows:
        ids, at = np.array([*encoding.encode_ordinary(text or ""), 0], np.uint32), 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def near_groups(rows, size):
    """Shingle count, component and whether it stays for each document, from all pairs."""
    sets = {}
    for doc, text in rows:
        found = WORD.findall((text or "").translate(FOLD))
        sets[doc] = {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, size):
    found = minhash.near_duplicates(docs, size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == near_groups(rows, size)


@pytest.mark.parametrize("small", [60, 256])
def test_near_duplicates_at_the_edge_of_similarity(spark, monkeypatch, small):
    """Two texts and many copies of each, of which some are just similar enough to another one."""
    monkeypatch.setattr(minhash, "SMALL", small)
    rng, rows = random.Random(5), []
    for base in ([f"{name}{i}" for i in range(80)] for name in "ab"):
        for _ in range(90):
            copy = list(base)
            for at in rng.sample(range(80), rng.randint(2, 11)):
                copy[at] = f"new{rng.randrange(12)}"
            rows.append((len(rows), " ".join(copy[:rng.randint(74, 80)])))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    expected = near_groups(rows, 2)
    assert 10 < sum(kept for _, _, kept in expected.values()) < 170
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == expected


@pytest.mark.parametrize("part", [50, 4096])
def test_near_duplicates_compare_all_documents_of_a_band(spark, monkeypatch, part):
    """Hundreds of different texts share a band, and two similar ones stand anywhere among them."""
    monkeypatch.setattr(minhash, "SMALL", 16)
    monkeypatch.setattr(minhash, "PART", part)
    draw = random.Random(8)
    signature = lambda: bytes(draw.randrange(256) for _ in range(72))
    rows = [(1, i, i, signature(), 3, [3 * i, 3 * i + 1, 3 * i + 2]) for i in range(400)]
    pairs = {(i, 399 - i) for i in range(0, 200, 20)}
    for a, b in pairs:
        rows[b] = (1, b, b, *rows[a][3:])
    docs = spark.createDataFrame(rows, "band long, rep long, label long, signature binary, n_shingles long, shingles array<long>")
    cells = minhash._cells(docs).join(docs.select("rep", "shingles"), "rep").repartition("cell")
    found = (cells.sortWithinPartitions("cell", "side", "label").select("cell", "side", "rep", "label", "signature", "shingles")
             .mapInArrow(minhash._links(46, 80), "src long, dst long").collect())
    assert {tuple(sorted(link)) for link in found} == pairs


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    table = [(None, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")),
             (None, text("a") + " more"), (7, text("d") + " more"), (7, text("d")), (9, text("b"))]
    docs = spark.createDataFrame(table, "doc_id long, text string").withColumn("row", F.lit("x")).coalesce(1)
    kept = [(r["doc_id"], r["text"][0], r["row"]) for r in minhash.drop_near_duplicates(docs).collect()]
    assert Counter(kept) == Counter([(None, "a", "x"), (9, "b", "x"), (None, "c", "x"), (7, "d", "x"), (7, "e", "x")])
    found = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect())
    assert found == {(None, None, True): 2, (None, None, False): 1, (None, 9, False): 1, (9, 9, True): 1,
                     (7, 7, True): 2, (7, 7, False): 2}


def test_archives_keep_pages_that_hold_record_headers(spark):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: 9\r\n\r\nsome text\r\n\r\n"
    htmls = [None, "", "x" * 2000, "x" * 2000, record.format(3) * 2, "WARC/1.0\r\n\r\n" * 3, "é" * 999 + "WARC/1.0\r\n",
             "é" * 999 + "WARC/1.0\r\n", *(record.format(50 + i) + "z" * i for i in range(40))]
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string").withColumn("url", F.lit("u\r\nv")).coalesce(1)
    folder = scratch_dir(spark, "test-archives")
    warc.write_archives(pages, folder)
    found = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert found.keys() == set(range(len(htmls)))
    for page, r in found.items():
        payload, other = (htmls[page] or "").encode(), {2: 3, 6: 7}.get(page)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if other else "response", other)


def test_fingerprints_compare_with_the_next_document(docs, rows):
    found = {r["doc_id"]: r for r in simhash.fingerprint_documents(docs).collect()}
    texts = [text or "" for _, text in rows]
    for (doc, _), text, other in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[190]["fingerprint"]


def test_tasks_hold_little_memory_beside_a_large_batch():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(400)) for i in range(2000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), texts], ["id", "text"])

    def peak_mb(work):
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    assert peak_mb(lambda: [None for _ in minhash._signatures(5, 12, 3)(iter([batch]))]) < 30
    assert peak_mb(lambda: [None for _ in minhash._sets(5)(iter([batch]))]) < 30
    assert peak_mb(character_classes.__wrapped__) < 40


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(128) for _ in range(30)]
    prints = list({b ^ sum(1 << bit for bit in rng.sample(range(128), k)) for b in base for k in range(6)})
    df = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    found = {(r["fingerprint"], r["near"], r["distance"]) for r in simhash.near_fingerprints(df, df, 3).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_quality_counts_match_a_plain_count(docs, rows):
    for r in quality.apply_rules(docs, vocabulary("piece_bpe_32k.model")).collect():
        text = rows[r["doc_id"]][1] or ""
        found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        repeated = {i + j for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for j in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (r["base_failed"] and r["kept"])


def made_up(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "gen", "ber"], "cc": ["ñe", "rra", "os"]}
    table = [(made_up(rng, kinds[k], 30), k) for k in kinds for _ in range(40)]
    model = language_id.train(spark.createDataFrame(table, "text string, lang string"))
    tests = [(made_up(rng, kinds[k], 8), k) for k in kinds for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    found = language_id.identify(spark.createDataFrame(tests, "text string, lang string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)


def test_long_texts_in_unlearned_languages_are_rejected(spark):
    rng = random.Random(7)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "gen", "ber"], None: ["ka", "pre", "tto", "gli"]}
    table = [(made_up(rng, kinds[k], 200), k) for k in kinds for _ in range(30)]
    docs = spark.createDataFrame(table, "text string, lang string")
    kept = Counter(r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect())
    assert kept == {"aa": 30, "bb": 30}


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rng = random.Random(8)
    table = [(made_up(rng, ["ka", "lo", "mi"], 12), "aa") for _ in range(20_000)] + [(made_up(rng, ["schu", "gen", "ber"], 40), "bb")] * 2
    model = language_id.train(spark.createDataFrame(table, "text string, lang string"))
    tests = spark.createDataFrame([(made_up(rng, ["schu", "gen", "ber"], 8),) for _ in range(20)], "text string")
    assert {r["lang_pred"] for r in language_id.identify(tests, model).collect()} == {"bb"}


def learn(spark, table, *size):
    """A model of labelled texts, whose labels come as a table of their own."""
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(table)], "doc_id long, text string, toxic int")
    return toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), *size)


def test_toxicity_of_held_out_texts_and_gradients(spark):
    rng = random.Random(6)
    marked = lambda toxic: made_up(rng, ["ka", "lo", "mi", "tu"], 40) + (" xubad kalo xuworse" if toxic else "") + made_up(rng, ["ka"], 9)
    table = [(marked(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = learn(spark, table[:250] + [(None, 1), (table[0][0], None)])
    found = toxicity.score(spark.createDataFrame([*table[250:], (None, 0), ("", 0)], "text string, toxic int"), model).collect()
    assert sum((r["toxicity"] >= 0.7) == r["toxic"] for r in found) >= 0.95 * len(found)

    random_numbers = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in toxicity.new_weights(3).items()}
    x, labels = random_numbers.normal(size=(6, 5, toxicity.INPUTS)), np.array([1.0, 0, 1, 0, 1])
    filled = np.arange(6)[:, None] < np.array([6, 3, 1, 5, 6])

    def loss(name, step):
        score = toxicity.forward({**weights, name: weights[name] + step}, x, filled)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in toxicity.gradients(weights, x, filled, labels).items():
        way = random_numbers.normal(size=gradient.shape)
        assert abs((loss(name, 1e-4 * way) - loss(name, -1e-4 * way)) / 2e-4 - (gradient * way).sum()) < 1e-4


def test_toxicity_learns_from_few_different_texts(spark, monkeypatch):
    learned, sample = [], toxicity.Sample
    monkeypatch.setattr(toxicity, "Sample", lambda texts, *others: learned.append(texts) or sample(texts, *others))
    rng = random.Random(9)
    texts = [made_up(rng, ["ka", "lo", "mi", "tu"], 20) for _ in range(400)]
    for table, size in ((texts[:10] * 100, 500), (texts, 100)):
        learn(spark, [(t, len(t) % 2) for t in table], size)
    assert len(learned[0]) == 10 and 50 < len(learned[1]) <= 100


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    model = toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic")))
    results = [sharding.shard_by_size(none), line_dedup.dedup_lines(none), minhash.near_duplicates(none),
               byte_bpe.encode(none, vocabulary("byte_bpe_multi_50k.tiktoken")), simhash.fingerprint_documents(none),
               packing.pack_documents(none, vocabulary("byte_bpe_50k.tiktoken")), toxicity.score(none, model),
               quality.apply_rules(none, vocabulary("piece_bpe_32k.model")),
               language_id.identify(none, language_id.train(none.select("text", "lang")))]
    assert [df.count() for df in results] == [0] * len(results)
