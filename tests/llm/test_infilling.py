"""Cuts at line ends and their reversal."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revwise.llm.infilling import LineIndex, fill_in_middle, original_text


@settings(max_examples=200, deadline=None)
@given(st.text("a\né😀", max_size=400))
def test_offsets_match_counted_lines(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    index = LineIndex(text)
    assert index.lines == len(lines)
    assert [index.offset(rank) for rank in range(len(lines) + 1)] == [sum(map(len, lines[:rank])) for rank in range(len(lines) + 1)]


def test_many_lanes():
    text = "".join("x" * (i % 7) + "\n" for i in range(10_000))
    index = LineIndex(text)
    assert len(index.lanes) == 4
    for rank in (0, 1, 15, 16, 17, 255, 256, 4095, 4097, 9999, 10_000):
        assert text[:index.offset(rank)].count("\n") == rank and index.offset(rank) == sum(i % 7 + 1 for i in range(rank))


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 0)])
def test_round_trip(spark, percent, suffix_first):
    texts = [None, "", "one line", "\n\n\n", "holds <M> itself\n", *("é😀 line\n" * (i % 40) + "end" * (i % 2) for i in range(200)), "z\n" * 50_000]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)] + [(None, "a\nb\n", "x", 3), (7, texts[7], "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    got = fill_in_middle(docs, percent=percent, suffix_first=suffix_first)
    got = got.select("*", original_text(F.col("output"), F.col("form")).alias("back")).collect()
    assert sorted((str(r.doc_id), r.back) for r in got) == sorted((str(r[0]), r[1] or "") for r in rows)
    forms = [r.form for r in got]
    assert (forms.count("plain") <= 10) == (percent == 100) and ("spm" in forms) == (suffix_first > 0) and "psm" in forms
    for r in got:
        if r.form == "psm":
            assert r.output.index("<S>") == 3 + r.prefix_chars and len(r.output) - r.output.index("<M>") - 3 == r.middle_chars
        if r.form == "plain":
            assert r.prefix_chars is r.middle_chars is None
    assert fill_in_middle(docs.limit(0)).count() == 0
