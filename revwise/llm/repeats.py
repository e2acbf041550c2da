"""Removal of long passages that occur more than once in a collection of texts.

Every suffix has a number, a hash of its first bytes. Combined with the number at a
later offset, it stands for twice the length, and the numbers of one round serve the
next. Suffixes are never sorted: texts are hashed where they lie, and numbers compared.

Not every suffix is compared: some byte of every passage is an anchor, chosen by the
passage alone. Only around anchors whose surroundings repeat in part are all suffixes
refined to the full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.tables import stored
from revwise.llm.words import chunks, mix, utf8

PASSAGE = 400
FIRST = 8
COMMON, SPREAD = 1000, 64

_BYTES = np.random.default_rng(13).integers(0, 1 << 63, 256, dtype=np.uint64)


def refined(data: np.ndarray, buckets: np.ndarray | None, size: int, length: int) -> np.ndarray:
    """Bucket numbers of all suffixes by their first ``length`` bytes, from those by their first ``size``."""
    buckets = _BYTES[data] if buckets is None else buckets
    while size < length:
        step = min(size, length - size)
        buckets = (buckets[:len(buckets) - step] * np.uint64(0x9E3779B97F4A7C15) + buckets[step:]) * np.uint64(0xD6E8FEB86659FD93)
        buckets ^= buckets >> np.uint64(32)
        size += step
    return buckets


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray, passage: int):
    """Anchors of the texts in ``data``: text, place, bucket by the next bytes, and number of all its surroundings.

    Each passage has an anchor in its first half, whose following half passage lies
    within it. The surroundings hold all passages that begin up to half a passage
    before the anchor, as far as the text has them.
    """
    reach = passage // 2
    length = passage - reach + 1
    if len(data) < passage:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    first = refined(data, None, 1, FIRST)
    least = _slide(first, reach, np.minimum)[:len(data) - passage + 1]
    for end in offsets[1:-1]:
        least[max(0, end - passage + 1):end] = 0
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
    at = np.flatnonzero(_slide(padded, reach, np.maximum) == first[:len(least) + reach - 1])
    text = np.searchsorted(offsets, at, side="right") - 1
    begin, end = offsets[text], offsets[text + 1]
    buckets = refined(data, first, FIRST, length)
    left, right = np.maximum(at - reach + 1, begin), np.minimum(at + reach - 1, end - length)
    around = mix(buckets[left] + mix(buckets[at] + mix(buckets[right] + (at - left).astype(np.uint64) * np.uint64(1 << 32)
                                                          + (right - at).astype(np.uint64))))
    return text, at - begin, buckets[at], around


def _anchor_rows(docs: DataFrame, passage: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                text, at, bucket, around = anchors(*utf8(part.column("text")), passage)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(around.view(np.int64)), part.column("row").take(pa.array(text)),
                     pa.array(at, pa.int32())], ["bucket", "around", "row", "at"])

    return docs.select("row", "text").mapInArrow(find, "bucket long, around long, row long, at int")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Union of ranges; those that touch become one."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reached[:-1]]))
    return [[int(a), int(b)] for a, b in zip(starts[new], reached[np.append(new[1:], len(starts)) - 1], strict=True)]


def _result(text: bytes, ranges: list[list[int]]) -> tuple[int, int, int, str]:
    kept, at = hashlib.sha256(), 0
    for start, end in ranges:
        kept.update(text[at:start])
        at = end
    kept.update(text[at:])
    return len(text), sum(b - a for a, b in ranges), len(ranges), kept.hexdigest()


_RESULT = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
_SPANS = pa.list_(pa.list_(pa.int64()))


def _in_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Anchors whose bucket is among ``buckets`` (a written table of bucket, n and mixed), with its ``mixed``.

    The anchors of a bucket that holds more than one in ``COMMON`` of all are spread over
    ``SPREAD`` partitions. Fewer than ``COMMON`` buckets can, so they fit into every task.
    """
    total = buckets.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(buckets.where(F.col("n") * COMMON > total).select("bucket", F.lit(True).alias("common")))
    parts = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    own = F.when(F.col("common"), F.pmod(F.xxhash64("row", "at"), F.lit(SPREAD)).cast("int")).otherwise(0)
    spread = buckets.join(common, "bucket", "left").select("bucket", "mixed", F.explode(parts).alias("part"))
    return (rows.join(common, "bucket", "left").withColumn("part", own).join(spread, ["bucket", "part"])
            .select("around", "row", "at", "mixed"))


def _counted(found: DataFrame) -> DataFrame:
    """Anchors with the number ``n`` of those with the same surroundings, and ``one`` of these.

    Where more than one in ``COMMON`` of all anchors share their surroundings, they are
    joined where they lie, not brought together. Fewer than ``COMMON`` surroundings can.
    """
    alike = found.groupBy("around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("one"))
    common = F.broadcast(alike.where(F.col("n") * COMMON > found.count()))
    others = found.join(common, "around", "left").where("one is null").select(found.columns)
    return found.join(common, "around").unionByName(others.join(alike, "around"))


def find_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Bytes of every text that lie in a passage of ``passage`` bytes found anywhere else.

    ``docs`` has doc_id and text, read as UTF-8. Passages never cross texts; both
    occurrences may lie in one text and may overlap. Returns doc_id, n_bytes,
    n_removed, n_spans, kept_sha256 (of the bytes outside the spans) and spans (start
    and end of each maximal run of such bytes), one row per row of ``docs``. Null texts
    count as empty. Every row is a text of its own, so texts that are repeated whole,
    if long enough, are removed in all rows.
    """
    reach = passage // 2
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    rows = _anchor_rows(docs, passage)
    repeated = stored(rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
                      .where("n > 1").select("bucket", "n", (F.col("low") < F.col("high")).alias("mixed")), "repeated-buckets")
    found = stored(_in_buckets(rows, repeated), "repeated-anchors")
    # Surroundings that repeat whole need no further look, but one of them is compared with others of its bucket.
    found = (_counted(found).withColumn("whole", F.col("n") > 1)
             .withColumn("open", F.col("mixed") & (~F.col("whole") | (F.struct("row", "at") == F.col("one"))))
             .where("whole or open").groupBy("row").agg(F.collect_set(F.struct("at", "whole", "open")).alias("anchors")))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                columns: dict[str, list] = {name: [] for name in ("row", "doc_id", "text", "spans", "suffix", "at", "n", *dict(_RESULT))}
                suffixes = []

                def add(columns=columns, **values) -> None:
                    for name, column in columns.items():
                        column.append(values.get(name))

                for row, doc_id, text, marks in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text", "anchors")), strict=True):
                    text = text.encode()
                    at = np.array([m["at"] for m in marks or ()], np.int64)
                    whole = np.array([m["whole"] for m in marks or ()], bool)
                    left, right = np.maximum(at - reach + 1, 0), np.minimum(at, len(text) - passage)
                    spans = _ranges(left[whole], right[whole] + passage)
                    is_open = np.array([m["open"] for m in marks or ()], bool)
                    if not is_open.any():
                        add(doc_id=doc_id, spans=spans, **dict(zip(dict(_RESULT), _result(text, spans), strict=True)))
                        continue
                    add(row=row, doc_id=doc_id, text=text.decode(), spans=spans)
                    known = np.zeros(len(text) - passage + 2, np.int64)
                    np.add.at(known, left[whole], 1)
                    np.add.at(known, right[whole] + 1, -1)
                    wanted = np.zeros(len(known), np.int64)
                    np.add.at(wanted, left[is_open], 1)
                    np.add.at(wanted, right[is_open] + 1, -1)
                    starts = np.flatnonzero(np.cumsum(wanted)[:-1] > 0)
                    numbers = refined(np.frombuffer(text, np.uint8), None, 1, passage)[starts]
                    suffixes.append((np.full(len(starts), row), numbers.view(np.int64), starts, 1 + (np.cumsum(known)[starts] > 0)))
                types = {"row": pa.int64(), "doc_id": pa.int64(), "text": pa.string(), "spans": _SPANS, "suffix": pa.int64(),
                         "at": pa.int32(), "n": pa.int32()} | dict(_RESULT)
                yield pa.RecordBatch.from_arrays([pa.array(columns[c], t) for c, t in types.items()], list(types))
                if suffixes:
                    own = dict(zip(("row", "suffix", "at", "n"), map(np.concatenate, zip(*suffixes, strict=True)), strict=True))
                    size = len(own["row"])
                    yield pa.RecordBatch.from_arrays([pa.array(own[c]).cast(t) if c in own else pa.nulls(size, t) for c, t in types.items()], list(types))

    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    texts = stored(docs.join(found, "row", "left").mapInArrow(
        refine, f"row long, doc_id long, text string, spans array<array<long>>, suffix long, at int, n int, {result}"), "refined-texts")
    suffixes = texts.where("suffix is not null").select("row", "suffix", "at", "n")
    again = suffixes.groupBy("suffix").agg(F.sum("n").alias("n")).where("n > 1").select("suffix")
    starts = suffixes.where("n = 1").join(again, "suffix").groupBy("row").agg(F.collect_set("at").alias("starts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, starts in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "starts")), strict=True):
                known = np.array(spans, np.int64).reshape(-1, 2)
                more = np.array(starts or [], np.int64)
                spans = _ranges(np.append(known[:, 0], more), np.append(known[:, 1], more + passage))
                rows.append((*_result(text.encode(), spans), spans))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, (_, t) in zip(columns, [*_RESULT, ("spans", _SPANS)], strict=True))],
                ["doc_id", *dict(_RESULT), "spans"])

    output = ["doc_id", *dict(_RESULT), "spans"]
    rest = texts.where("text is not null").select("row", "doc_id", "text", "spans").join(starts, "row", "left")
    return (texts.where("n_bytes is not null").select(output)
            .union(rest.mapInArrow(finish, f"doc_id long, {result}, spans array<array<long>>")))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of all documents in passages of 400 bytes that occur more than once, with the spans that they fill."""
    return find_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
