"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def test_stages(spark, scratch):
    # All texts, insults and credentials here are made up for the test.
    pick = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(400):
        text = pick.choices(words, k=60)
        if i % 8 == 0:
            text[5] = "numbskull"
        if i % 8 == 1:
            text[5] = "password=0a1b2c3d4e5f"
        rows.append((i, " ".join(text), "en", f"s{i % 2}", 0))
    rows += [(1000, rows[3][1], "en", "s0", 0), rows[4], (1001, None, None, None, None), (1002, "", "en", "s1", 0)]
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {r[0] for r in rows if r[0] % 8 or r[0] >= 1000} | {1000}
    assert {r.doc_id for r in kept["toxicity"]} == clean
    assert sorted(r.doc_id for r in kept["near_duplicates"]) == sorted(clean - {1000})
    assert len(kept["secrets"]) == len(clean) - 1
    masked = [r for r in kept["secrets"] if "password" in (r.text or "") or "[secret]" in (r.text or "")]
    assert len(masked) == 50 and all("0a1b" not in r.text and r.n_chars == len(r.text) for r in masked)
    assert {r.doc_id for r in kept["packing"]} == {r.doc_id for r in kept["mixing"]} <= clean


def test_empty_tables_and_clashing_columns(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    names = ["text_key", "kept_id", "size", "place", "document", "row", "n"]
    schema = f"{COLUMNS}, {', '.join(f'{n} string' for n in names)}"
    # The texts are made up for the test.
    rows = [(1, "a b c d e f g", "en", "s", 13, *names), (2, "a b c d e f g", "en", "s", 13, *names), (None, None, None, None, None, *names)]
    for name, stage in corpus_pipeline.STAGES:
        for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
            got = stage(spark, docs, scratch)
            assert name == "packing" or got.columns == docs.columns
            assert got.isEmpty() == docs.isEmpty()
