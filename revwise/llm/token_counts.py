"""Token counts of documents, looked up in a cache by digests of text and vocabulary.

The cache is a folder of Parquet files with one row per distinct text and
vocabulary. Documents are joined to it by digest. Only distinct texts that it lacks
are encoded, and their counts are appended for later runs. A repeated text is
encoded once, however many documents hold it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.tables import stored
from revwise.llm.tokens import encoder
from revwise.llm.words import chunks
from revwise.session import work_dir

CACHE_SCHEMA = "vocabulary string, digest binary, n_tokens long"


def vocabulary_digest(path: str) -> str:
    """Digest of a vocabulary file, so that a changed file never meets old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _cached(spark: SparkSession, cache_dir: str, vocabulary: str) -> DataFrame:
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs that started together may both have appended a text.
    return cache.where(F.col("vocabulary") == vocabulary).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = 1024) -> DataFrame:
    """Columns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs``.

    ``tokenizer_path`` must be readable under the same name by the driver and all
    executors. ``cache_dir`` is a folder for the counts; it may not exist yet. A null
    text counts as empty, with no tokens. Texts count whole, and since every byte can
    change the tokens, that is the only normalisation. Repeated rows and repeated or
    null ids each give a row.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary_digest(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer_path)
        for batch in batches:
            for part in chunks(batch):
                sizes = [len(ids) // 4 for ids in count(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(sizes, pa.int64())], ["digest", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = _cached(spark, cache_dir, vocabulary)
    misses = docs.groupBy("digest").agg(F.first("text").alias("text")).join(known, "digest", "left_anti")
    counted = stored(misses.mapInArrow(encode, "digest binary, n_tokens long"), "token-counts")
    known = stored(known.union(counted), "token-counts")
    counted.select(F.lit(vocabulary).alias("vocabulary"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    return (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(known, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents by a byte-level vocabulary, with a cache of this run's own."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, path, f"{work_dir(spark, 'token-cache')}/counts")
