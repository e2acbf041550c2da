"""Document fingerprints of closed syncmers.

A run of 16 code points is an anchor when the smallest of its inner 5-point runs lies
at either edge. Whether a run is an anchor depends on the run alone, so an edit only
changes the anchors that it touches. A fingerprint keeps the 64 anchors with the
smallest hashes, in text order, and two fingerprints match where the same anchors
come in the same order. A short text may have no anchor; then it is one as a whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from revwise.llm.words import chunks, mix

INNER, OUTER, KEPT = 5, 16, 64


def anchors(points: np.ndarray) -> np.ndarray:
    """32-bit hashes of all anchors of a text, given as code points, in text order.

    A shorter text is a single anchor; an empty one has none.
    """
    n = len(points)
    if n < OUTER:
        return _whole(points) if n else np.zeros(0, np.uint32)
    inner = points[:n - INNER + 1].astype(np.uint32)
    for i in range(1, INNER):
        inner = inner * np.uint32(0x01000193) + points[i:n - INNER + 1 + i]
    inner ^= inner >> np.uint32(15)
    inner *= np.uint32(0x2C1B3C6D)
    inner ^= inner >> np.uint32(12)
    width = OUTER - INNER + 1
    least, covered = inner, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = np.flatnonzero((least == inner[:n - OUTER + 1]) | (least == inner[width - 1:]))
    found = np.zeros(len(at), np.uint64)
    for i in (0, INNER, 2 * INNER, width - 1):
        found = mix(found + inner[at + i])
    return (found >> np.uint64(32)).astype(np.uint32)


def _whole(points: np.ndarray) -> np.ndarray:
    digest = hashlib.sha256(points.astype("<u4").tobytes()).digest()
    return np.frombuffer(digest[:4], "<u4")


def fingerprint(text: str) -> np.ndarray:
    """The anchors with the smallest hashes, each at its first place, in text order."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    found = anchors(points)
    if len(points) and not len(found):
        found = _whole(points)
    found, first = np.unique(found, return_index=True)
    return found[:KEPT][np.argsort(first[:KEPT])]


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """Estimated share of anchors that two texts have in common and in the same order, 0 to 1."""
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    both = np.union1d(x, y)
    if KEPT in (len(x), len(y)):  # beyond these, one side's anchors are not known
        both = both[:KEPT]
    place = {int(a): i for i, a in enumerate(y) if a <= both[-1]}
    ends: list[int] = []  # smallest last place of an ordered match of each length
    for a in x.tolist():
        if (i := place.get(a)) is not None:
            at = bisect_left(ends, i)
            ends[at:at + 1] = [i]
    return len(ends) / len(both)


def _as_text(found: np.ndarray) -> str:
    return found.astype(">u4").tobytes().hex()


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, and of the text with its last quarter replaced.

    ``docs`` has doc_id and text. The last floor(n / 4) code points of a text give way
    to the first as many of the next document by doc_id; after the last comes the
    first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, one row per row of ``docs``. Null texts count as empty;
    two empty texts are alike. Null ids come first, and rows with the same id follow
    each other by text. A single row is its own next document.

    Rows are dealt out by ranges of doc_id, each with a copy of the row after it, so
    texts are moved once and no window spans the whole table.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, least, nulls = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts), F.min("doc_id"),
                                  F.count_if(F.col("doc_id").isNull())).first()
    # Each range but the first begins with a document's id, so the row after a range is known by its id.
    cuts = np.array(sorted({c for c in cuts or [] if c > least}), np.int64)

    @F.pandas_udf(ArrayType(LongType()))
    def places(ids: pd.Series) -> pd.Series:
        """Twice the number of a row's range, and one more than that of a range that the row follows."""
        known = ids.fillna(-1).to_numpy(np.int64)
        ranges = np.where(ids.isna(), 0, np.searchsorted(cuts, known, side="right"))
        starts = (ranges > 0) & (cuts[np.maximum(ranges - 1, 0)] == known) if len(cuts) else np.zeros(len(ids), bool)
        first = ids.isna() if nulls else known == least
        return pd.Series([[2 * r, *([2 * r - 1] if s else []), *([2 * len(cuts) + 1] if f else [])]
                          for r, s, f in zip(ranges.tolist(), starts, first, strict=True)])

    rows = (docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text")
            .repartition(F.shiftright("place", 1)).sortWithinPartitions("place", F.asc_nulls_first("doc_id"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in chunks(batch):
                found = []
                for place, doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    own = fingerprint(text)
                    if last and last[0] in (place, place - 1) and last[0] % 2 == 0:
                        _, of, before, known = last
                        n = len(before)
                        edited = before[:n - n // 4] + text[:n // 4]
                        changed = fingerprint(edited)
                        found.append((of, n, hashlib.sha256(edited.encode()).hexdigest(), _as_text(known), _as_text(changed),
                                      likeness(known, changed), likeness(known, own)))
                    last = (place, doc_id, text, own)
                yield _rows(found)

    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


def _rows(found: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = list(zip(*found, strict=True)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
