"""Repeated passages against a count of every passage."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from revwise.llm import repeats
from revwise.llm.repeats import find_repeats


def brute_force(texts, passage):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + passage] for t in texts for i in range(len(t) - passage + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - passage + 1):
            if seen[text[i:i + passage]] > 1:
                gone[i:i + passage] = b"\1" * passage
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield len(text), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("passage", [40, 41])
def test_spans_match_every_passage(spark, passage):
    pick = random.Random(passage)
    source = "".join(pick.choices("abcdé ", k=3000))
    texts = [None, "", "a" * 39, "a" * 300, "ab" * 100, "x" * 41]
    for _ in range(200):
        parts = []
        for _ in range(pick.randrange(1, 5)):
            start = pick.randrange(2900)
            parts += [source[start:start + pick.randrange(20, 90)], "".join(pick.choices("vwxyz", k=pick.randrange(4)))]
        texts.append("".join(parts))
    copied = list(texts[20])
    for at in range(30, len(copied), 60):
        copied[at] = "#"
    texts += [texts[20], texts[20], "".join(copied), "q" + texts[21]]
    docs = spark.createDataFrame([(i or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id or 0: tuple(r)[1:5] for r in find_repeats(docs, passage).collect()}
    assert got == dict(enumerate(brute_force(texts, passage)))


def test_spans_match_with_fewer_common_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 50)
    test_spans_match_every_passage(spark, 42)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 7 + "end of the text that comes twice")] * 2, "doc_id long, text string")
    assert [r.n_removed for r in find_repeats(docs, 50).collect()] == [67, 67]
    assert find_repeats(docs.limit(0)).count() == 0


def test_common_surroundings_stay_spread(spark, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        anchors = spark.range(0, 8000, 1, 8).selectExpr("if(id % 2 = 0, -1, id div 4) as around", "id as row", "3 as at", "true as mixed")
        anchors.write.parquet(f"{tmp_path}/anchors")
        rows = (repeats._counted(spark.read.parquet(f"{tmp_path}/anchors"))
                .selectExpr("around", "row", "n", "one.row as one", "spark_partition_id() as part").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = [(-1, i, 4000, 0) if i % 2 == 0 else (i // 4, i, 2, i // 4 * 4 + 1) for i in range(8000)]
    assert sorted((tuple(r)[:4] for r in rows), key=lambda r: r[1]) == expected
    assert max(Counter(r.part for r in rows if r.around == -1).values()) < 2000
