"""Prepares a corpus for training a language model, from raw documents to token sequences.

Each stage takes the documents that the one before it kept, and returns documents
with the same columns, further ones included; the last returns the pieces of packed
sequences. An empty table passes through all stages and gives no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.mixing import mix, word_count
from revwise.llm.near_duplicates import near_duplicates
from revwise.llm.packing import pack
from revwise.llm.secrets import secret_mask
from revwise.llm.tables import stored
from revwise.llm.toxicity import THRESHOLD, learn_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold. Null and empty texts score lowest and stay."""
    score = learn_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles; repeated rows go too.

    Texts without words are in no group, so they all stay, null ones included.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_key"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text_key"]).select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked. Null texts stay null."""
    docs = docs.withColumn("text", secret_mask(docs)("text"))
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the sources' target weights, up to twice each. A null source is a source of its own."""
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized, room=F.octet_length("document.text")).select("row.document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens. Null texts count as empty."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, with each result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
