"""How quality filters of documents interact: what each removes, depending on the order.

Five filters are audited: A drops short texts, B repetitive ones, C texts with many
capitals, D texts with symbols of code and markup, E exact copies. One pass over the
bytes of a text gives all counts that they need. A finite-state transducer, given as
tables, tells for every byte whether it begins a word, a code point, a capital or a
symbol; the words go into a hash table that compares them in full.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.tables import stored
from revwise.llm.words import chunks, utf8

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

WORD, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8
BLOCK = 1 << 16


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """State after each byte (1 within a word, else 0), and what is emitted for each state and byte."""
    inside = np.ones(256, np.uint8)
    inside[list(b"\t\n\v\f\r ")] = 0
    emitted = np.full((2, 256), CHARACTER, np.uint8)
    emitted[:, 0x80:0xC0] = 0  # bytes that go on with a code point
    emitted[0, inside == 1] |= WORD
    emitted[:, ord("A"):ord("Z") + 1] |= CAPITAL
    emitted[:, list(b"#$%&*|")] |= SYMBOL
    return inside, emitted.ravel()


_INSIDE, _EMITTED = _transducer()


def text_counts(column: pa.Array) -> dict[str, list]:
    """Words, distinct words, code points, capitals A to Z, symbols and a digest of every text; null counts as empty."""
    data, offsets = utf8(column)
    # The state after a byte depends on that byte alone, so all bytes are looked up at once.
    after = _INSIDE[data]
    before = np.append(np.zeros(1, np.uint8), after)
    before[offsets] = 0
    emitted = _EMITTED[before[:-1].astype(np.uint16) * 256 + data]
    starts = np.flatnonzero(emitted & WORD)
    ends = np.flatnonzero(after > (before[1:] & np.append(after[1:], np.uint8(0)))) + 1
    first, text = np.searchsorted(starts, offsets).tolist(), data.tobytes()

    def distinct(begin: int, end: int) -> int:
        table: set[bytes] = set()
        for i in range(begin, end, BLOCK):
            spans = (edges[i:min(i + BLOCK, end)].tolist() for edges in (starts, ends))
            table.update(map(text.__getitem__, map(slice, *spans)))
        return len(table)

    def total(flag: int) -> list[int]:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(emitted & flag != 0, out=sums[1:])
        return np.diff(sums[offsets]).tolist()

    return {"words": np.diff(first).tolist(), "distinct": list(map(distinct, first[:-1], first[1:])),
            "characters": total(CHARACTER), "capitals": total(CAPITAL), "symbols": total(SYMBOL),
            "digest": [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]}


def failed_filters(docs: DataFrame) -> DataFrame:
    """Columns doc_id, part (the source, or empty), text_key (a digest) and failed: the filters A to D that drop the text, as bits."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = text_counts(part.column("text"))
                keys = found.pop("digest")
                n = {name: np.array(values, np.int64) for name, values in found.items()}
                fails = [n["words"] < 50, 100 * n["distinct"] < 65 * n["words"],
                         100 * n["capitals"] > 5 * n["characters"], n["symbols"] > 0]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), pa.array(keys, pa.binary()),
                     pa.array(sum(fail.astype(np.int32) << i for i, fail in enumerate(fails)), pa.int32())],
                    ["doc_id", "part", "text_key", "failed"])

    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return docs.mapInArrow(scan, "doc_id long, part string, text_key binary, failed int")


def _steps() -> Column:
    """All orders of the filters, step by step: the filter's bit and the bits of those before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what every filter removes at each step of every order, for each source.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and toxic (1 or
    other). Returns for each part, filter_order and step: kept (documents after the step),
    removed (by it), redundant (failing its filter, but removed before), unique_fails
    (failing its filter alone), good_lost and toxic_lost (removed with quality or toxic
    1), and shapley (removed by its filter, summed over all orders). Filter E drops a text
    that a smaller doc_id has too. Rows without doc_id are never dropped as copies, and
    repeated rows all count; of repeated labels the highest counts. No documents give no
    rows.
    """
    rows = stored(failed_filters(docs), "failed-filters")
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(
        F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("long").alias(c) for c in ("quality", "toxic")))
    rows = rows.join(labels, "doc_id", "left").fillna(0, ["quality", "toxic"])

    # All count as copies at first; then the rows with the smallest doc_id of each text are moved.
    cell = F.struct("part", "failed", "quality", "toxic")
    named = F.when(F.col("doc_id").isNotNull(), F.lit(COPY)).otherwise(0)
    everything = rows.select("part", F.col("failed").bitwiseOR(named).alias("failed"), "quality", "toxic", F.lit(1).alias("n"))
    first = (rows.where("doc_id is not null").groupBy("doc_id", "text_key").agg(F.collect_list(cell).alias("cells"))
             .groupBy("text_key").agg(F.min(F.struct("doc_id", "cells")).alias("first")).select(F.inline("first.cells")))
    moved = first.select("part", F.explode(F.array(F.struct("failed", F.lit(1).alias("n")), F.struct(
        F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), F.lit(-1).alias("n")))).alias("move"), "quality", "toxic")
    counts = (everything.union(moved.select("part", "move.failed", "quality", "toxic", "move.n")).groupBy("part", "failed")
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("quality")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))

    def total(condition, value=lambda c: c["n"]) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(condition(c["failed"]), value(c)).otherwise(0))

    bit, before = F.col("bit"), F.col("before")

    def removed(failed: Column) -> Column:
        return (failed.bitwiseAND(bit) != 0) & (failed.bitwiseAND(before) == 0)

    # Of the orders in which a document fails n filters, each of these comes first in an equal share.
    orders = len(list(permutations(FILTERS)))
    return (counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
            .select("part", "counts", F.inline(_steps()))
            .select("part", "filter_order", "step",
                    total(lambda f: f.bitwiseAND(before.bitwiseOR(bit)) == 0).alias("kept"),
                    total(removed).alias("removed"),
                    total(lambda f: (f.bitwiseAND(bit) != 0) & (f.bitwiseAND(before) != 0)).alias("redundant"),
                    total(lambda f: f == bit).alias("unique_fails"),
                    total(removed, lambda c: c["good"]).alias("good_lost"),
                    total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
                    total(lambda f: f.bitwiseAND(bit) != 0,
                          lambda c: (c["n"] * orders / F.bit_count(c["failed"])).cast("long")).alias("shapley")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of the five filters over all documents, for each source."""
    return audit_filters(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
