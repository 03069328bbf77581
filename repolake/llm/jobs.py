"""One function for each operator, applied to the tables of a folder.

Each takes (spark, folder) and returns one row per document, page or piece.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.llm import (byte_bpe, language_id, line_dedup, minhash, packing, quality, repeated_passages, sharding,
                          simhash, toxicity, warc)
from repolake.session import scratch_dir

TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_class(parts: int) -> Column:
    """A fixed split of the documents: the checksum of the doc_id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    dealt = sharding.shard_by_size(_table(spark, folder, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, lines dropped because an earlier document holds them, and a digest of the rest."""
    kept = line_dedup.dedup_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of what they decode to."""
    coded = byte_bpe.encode(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = _id_class(4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text", "familiar")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    archives = scratch_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited text and to the next document."""
    return simhash.fingerprint_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, vocabulary figures and verdict for each document."""
    judged = quality.apply_rules(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _id_class(3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    scored = toxicity.score(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that stand anywhere else."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
