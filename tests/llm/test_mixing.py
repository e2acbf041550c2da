"""Source targets, the splitting tree and the mix."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revwise.llm import mixing
from revwise.llm.mixing import mix, source_targets, split_blocks, word_count


def shared(sizes, share=1.5, most=2.0):
    """Targets by repeated sharing of what exceeds a limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    fixed, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        part = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if part[s] > most * sizes[s]]
        if not over:
            return fixed | part
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 100, "c": 1000, None: 5}, {"Z": 7, "a": 7, "é": 7, "b": 0}, {"one": 3}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), 1.5, 2.0).collect()
    assert {r.source: r.target for r in got} == pytest.approx(shared(sizes))


def test_tree_deals_every_block_once(spark):
    quotas = {1: 300, 2: 40, 3: 1}
    rows = split_blocks(spark.createDataFrame(list(quotas.items()), "number int, blocks long"), 4, 3).collect()
    assert Counter((r.number, r.block) for r in rows) == Counter((n, b) for n, q in quotas.items() for b in range(q))
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 4
    spread = Counter(r.shard for r in rows if r.number == 2)
    assert len(set(spread.values())) > 1 and max(spread.values()) < 12


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BYTES", 400)
    rows = [(i, ("big", "mid", "low", None)[min(i % 9, 3)], " a\tb\n" * (i % 7), i, "x") for i in range(400)]
    rows += [rows[5], (None, "mid", None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copy int, shard string").withColumn("size", word_count(F.col("text")))
    first, again = ([(r.row.doc_id, r["copy"], r.shard) for r in mix(docs).collect()] for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len({s for *_, s in first}) > 8
    size, sizes, taken = {}, Counter(), defaultdict(int)
    for r in docs.collect():
        size[r.doc_id] = (r.source, r.size)
        sizes[r.source] += r.size
    for doc_id, *_ in first:
        taken[size[doc_id][0]] += size[doc_id][1]
    for source, target in shared(sizes).items():
        assert abs(taken[source] - target) <= 24
    assert max(Counter(d for d, *_ in first if d != 5).values()) <= 2
    assert mix(docs.limit(0)).count() == 0


def test_small_mixes_fill_all_partitions(spark):
    rows = [(i, "ab"[i % 2], 30) for i in range(3000)]
    dealt = Counter(r.shard for r in mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect())
    assert len(dealt) >= 8 and max(dealt.values()) < 2 * sum(dealt.values()) / len(dealt)
