"""Toxicity scores that see through disguised spelling.

Words written with look-alike signs, spread letters or repeated letters are restored
first: every sign stands for one or more letters, and the Viterbi algorithm picks the
most likely letters under a character model counted over all documents. Scores rest
on the words and word beginnings of a text, the restored ones included, that mark
toxic texts among labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from revwise.llm.words import PUNCTUATION, chunks, mix, text_shingles, utf8, word_hashes, word_spans

LABELLED_ROWS = 20_000
PREFIXES = (4, 5, 6)
THRESHOLD = 0.7
# Least share of toxic documents among those with a telling word.
TELLING = 0.8

# Letters that a sign may stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
_DISGUISED = re.compile(r"[0-9@$!|+€£]|[a-z]\*+[a-z]|([a-z])\1\1", re.IGNORECASE)
# Words of digits and punctuation alone are numbers, dates or times.
_NUMBER = re.compile(r"[^a-z@$|+€£!]*!*", re.IGNORECASE)
_SPREAD = re.compile(r"(?<!\S)[^\W_](?:[ .*_-]{1,2}[\w@$!|+€£]){2,}(?!\w)")
_OTHER = 26
# Restored words are kept up to this length.
CACHED = 40
# Log chance that a letter written twice stands for one.
SHORTENED = -3.5


def _letter_codes() -> np.ndarray:
    codes = np.full(256, _OTHER, np.int64)
    codes[97:123] = codes[65:91] = np.arange(26)
    return codes


LETTERS = _letter_codes()


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each four-letter sequence occurs in all texts; other signs count as one letter.

    The table has 27**4 entries however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**4, np.int64)
        for batch in batches:
            for part in chunks(batch):
                data, _ = utf8(part.column("text"))
                codes = LETTERS[np.concatenate([[0], data, [0]]).astype(np.uint8)]
                if len(codes) > 3:
                    total += np.bincount(((codes[:-3] * 27 + codes[1:-2]) * 27 + codes[2:-1]) * 27 + codes[3:], minlength=27**4)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["sequence", "n"])

    found = docs.select("text").mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(27**4)
    total[found["sequence"].to_numpy(np.int64)] = found["n"]
    return total


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after three others, smoothed by shorter contexts."""
    table, model = counts.reshape(27, 27, 27, 27), np.full(27, 1 / 27)
    for shorter in ((0, 1, 2), (0, 1), (0,), ()):
        n = table.sum(axis=shorter)
        model = (n + 5 * model) / (n.sum(axis=-1, keepdims=True) + 5)
    return np.log(model)


class Restorer:
    """Restores disguised words under a letter model."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.restore = lru_cache(20_000)(self.best)

    def best(self, word: str) -> str:
        """The most likely letters behind ``word``; signs that stand for no letter are left out."""
        paths = {(_OTHER, _OTHER, _OTHER): (0.0, "")}
        for run in re.finditer(r"(.)\1*", word.lower(), re.DOTALL):
            options = run[1] if "a" <= run[1] <= "z" else LOOKALIKES.get(run[1], "")
            times = {1: (1,), 2: (2, 1)}.get(len(run[0]), (1, 2))
            texts = [(letter * n, SHORTENED * (n < len(run[0]) == 2)) for letter in options for n in times]
            if run[1] == "!" and run.end() == len(word):  # the last may as well end a sentence
                texts.append(("", 0.0))
            if not texts:
                continue
            after: dict = {}
            for context, (score, text) in paths.items():
                for more, cost in texts:
                    state, total = context, score + cost
                    for letter in more:
                        code = ord(letter) - 97
                        total += self.model[(*state, code)]
                        state = (*state[1:], code)
                    if state not in after or after[state][0] < total:
                        after[state] = (total, text + more)
            paths = after
        return max((score + self.model[(*state, _OTHER)], text) for state, (score, text) in paths.items())[1]

    def words(self, text: str) -> list[str]:
        """Restored forms of all disguised words of a text."""
        found = {re.sub(r"[ .*_-]", "", m[0]) for m in _SPREAD.finditer(text)}
        at = 0
        for m in _DISGUISED.finditer(text):
            if m.start() >= at:
                start = max(text.rfind(" ", at, m.start()), text.rfind("\n", at, m.start())) + 1 or at
                at = min((i for i in (text.find(" ", m.end()), text.find("\n", m.end())) if i >= 0), default=len(text))
                found.add(text[start:at].strip(".,;:?\"'()\n\t "))
        return [(self.restore if len(word) <= CACHED else self.best)(word) for word in found if not _NUMBER.fullmatch(word)]


def _features(column: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning of the restored texts."""
    texts = [text or "" for text in column.to_pylist()]
    texts = pa.array([" ".join([text, *restorer.words(text)]) for text in texts], pa.large_string())
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets, PUNCTUATION)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    all_rows, hashes = [rows], [word_hashes(data, starts, ends)]
    for size in PREFIXES:
        long = ends - starts > size
        all_rows.append(rows[long])
        hashes.append(mix(word_hashes(data, starts[long], starts[long] + size) + np.uint64(size)))
    return np.concatenate(all_rows), np.concatenate(hashes)


def _one_of_each_group(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels without near copies, so that a text copied often does not make its own words look telling.

    Near copies agree on the smallest hash of their three-word runs by most hash
    functions; of rows that agree on any of four, one stays.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, first = text_shingles(part.column("text"), 3)
                least = [[int(mix(hashes[a:b] + np.uint64(i)).min().view(np.int64)) if b > a else i for i in range(4)]
                         for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [pa.array([row[i] for row in least], pa.int64()) for i in range(4)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *columns],
                                                 ["doc_id", "toxic", "k0", "k1", "k2", "k3"])

    rows = docs.join(F.broadcast(labels), "doc_id").mapInArrow(
        keys, "doc_id long, toxic int, k0 long, k1 long, k2 long, k3 long").toPandas().sort_values(["doc_id", "k0"])
    for key in ("k0", "k1", "k2", "k3"):
        rows = rows.drop_duplicates(key)
    return docs.sparkSession.createDataFrame(rows[["doc_id", "toxic"]].drop_duplicates("doc_id"), "doc_id long, toxic int")


def _marks(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> pd.DataFrame:
    """Features that mark toxic texts: their hash and the share of toxic documents among those that have them.

    A feature counts when nearly all of its documents are toxic, more than chance
    would give for any of all the features seen.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            for part in chunks(batch):
                rows, hashes = _features(part.column("text"), restorer)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[rows[new]].astype(np.int64)
                found, at = np.unique(hashes[new], return_index=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.add.reduceat(toxic, at)),
                         pa.array(np.diff([*at, new.sum()]))], ["feature", "toxic", "n"])

    rows = docs.join(F.broadcast(labels), "doc_id").select("text", "toxic").mapInArrow(count, "feature long, toxic long, n long")
    features = rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    share = labels.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return pd.DataFrame({"feature": np.zeros(0, np.int64), "share": np.zeros(0)})
    rate = F.col("toxic") / F.col("n")
    gain = F.col("toxic") * F.log(rate / share) + F.when(rate < 1, (F.col("n") - F.col("toxic")) * F.log((1 - rate) / (1 - share))).otherwise(0)
    # Few features pass: each needs about five toxic documents among the labelled.
    return (features.where((rate >= TELLING) & (rate > share)).withColumn("gain", gain)
            .where(F.col("gain") > np.log(1e5)).select("feature", ((F.col("toxic") + 4 * share) / (F.col("n") + 4)).alias("share")).toPandas())


def learn_scores(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Callable[[str], Column]:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); returns a function from a text column to scores.

    At most ``labelled_rows`` labels are used, chosen by a hash of doc_id. Labels that
    are null, or of documents that do not exist, are ignored; of repeated labels the
    highest counts. Without any toxic label all texts score 0.
    """
    docs = docs.select("doc_id", "text")
    used = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    used = docs.sparkSession.createDataFrame(used.toPandas(), "doc_id long, toxic int")
    used = _one_of_each_group(docs, used)
    model = letter_model(letter_counts(docs))
    marks = _marks(docs, used, model).sort_values("feature")
    shared = docs.sparkSession.sparkContext.broadcast((model, marks["feature"].to_numpy(np.int64), marks["share"].to_numpy(float)))

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known, shares = shared.value
        restorer = Restorer(model)
        for texts in batches:
            scores = [np.zeros(0)]
            for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"])):
                rows, hashes = _features(part.column("text"), restorer)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                found = np.unique(np.stack([rows[hit], at[hit]]), axis=1)
                clean = np.zeros(part.num_rows)
                np.add.at(clean, found[0], np.log1p(-shares[found[1]]))
                scores.append(1 - np.exp(clean))
            yield pa.array(np.concatenate(scores))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, toxic).

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.7), one row per
    row of ``docs``. Documents whose crc32(doc_id) modulo 3 is 1 are held out: their
    labels are never used. A null or empty text scores lowest.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    score = learn_scores(docs, labels.where(~held_out), labelled_rows)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    return toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
