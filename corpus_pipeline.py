"""Turn raw documents into packed training sequences.

Each stage takes all documents that the stage before it kept, and its result is
written as Parquet and read again, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.llm import language_id, line_dedup, minhash, packing, toxicity
from repolake.session import stored

# Documents whose likeliest language is less certain than this are rejected, those with
# fewer words of it (relative to the usual share), and those at least this toxic.
MIN_LANGUAGE_SCORE, MIN_FAMILIAR, TOXIC_FROM = 0.5, 0.5, 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters or of no certain language.

    The model is learned from the documents that name their language; if none does, all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    known = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return known.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
                       & (F.col("familiar") >= MIN_FAMILIAR)).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject toxic documents, by a model of those that the table ``labels`` covers.  Null texts stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that earlier documents hold.  Documents stay, also if no line is left."""
    kept = line_dedup.dedup_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles.

    Documents without words, or with a null text, all stay.
    """
    return minhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens.  A null text packs as an empty one."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder.  An empty table gives no rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
