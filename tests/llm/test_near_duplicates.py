"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from revwise.llm import near_duplicates as near_duplicates_module
from revwise.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, node string, root string"


def brute_force(rows, words, percent):
    sets = []
    for _, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))
    links = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i])
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], len(sets[i]), least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))


def variants(seed, copies, edits, length=120):
    """Made-up texts: copies of one word list, each with some words replaced."""
    pick = random.Random(seed)
    base = [pick.choice("abcdefghij") + str(pick.randrange(300)) for _ in range(length)]
    for _ in range(copies):
        text = list(base)
        for _ in range(pick.randrange(edits + 1)):
            text[pick.randrange(length)] = f"new{pick.randrange(10**6)}"
        yield " ".join(text)


def test_groups_match_all_pairs(spark):
    texts = [t for seed in range(6) for t in variants(seed, 9, 6)] + [
        None, "", " \n\t", "One", "one", "one two", "ONE\ttwo", "één twee drie vier", "Één twee drie vier", "a b c d e f"]
    rows = [(100 - i, t, "x", "y") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, percent=85).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 3, 85)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 80)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(5, "a b c d e f g", "", ""), (5, "a b c d e f g", "", ""), (None, "a b c d e f g", "", ""), (None, "alone", "", ""), (7, None, "", "")]
    got = sorted(map(str, map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())))
    assert got == sorted(map(str, [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (None, 1, None, True), (7, 0, 7, True)]))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_partner_behind_texts_of_other_length():
    def changed(sketch, places):
        return [r + (1 if i % 2 else -1) * (i in places) for i, r in enumerate(sketch)]

    first = [100] * near_duplicates_module.REGISTERS
    second = changed(first, range(12))
    # Each of the two is closer to nine sets that are too large to be partners.
    rows = [(1, 100, first), (2, 100, second)] + [(3 + 2 * i + k, 200, changed(sketch, range(20 + 4 * i, 24 + 4 * i)))
                                                  for i in range(9) for k, sketch in enumerate((first, second))]
    tile = pa.table({"node": [r[0] for r in rows], "root": [r[0] for r in rows], "n_shingles": [r[1] for r in rows],
                     "registers": pa.array([r[2] for r in rows], pa.list_(pa.int16())),
                     "shingles": [list(range(1000 * (r[0] > 2) * r[0], 1000 * (r[0] > 2) * r[0] + r[1])) for r in rows],
                     "of_row": [True] * len(rows)})
    assert near_duplicates_module.joining_links(tile, 85) == [(1, 2)]


@pytest.mark.parametrize("size", [40, 7])
def test_large_groups_of_loose_copies(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates_module, "TILE_NODES", size)
    rows = [(i, t, "", "") for i, t in enumerate([*variants(50, 70, 7), *variants(51, 60, 12)])]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, percent=85).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 3, 85)


def test_links_stay_fewer_than_loose_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "TILE_NODES", 100)
    counts = []
    monkeypatch.setattr(near_duplicates_module, "_tiles", lambda *a, tiles=near_duplicates_module._tiles: counts.append(tiles(*a)) or counts[-1])
    rows = [(i, t, "", "") for i, t in enumerate(variants(52, 400, 16))]
    near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, percent=85)
    assert len(counts) == 3 and sum(links.count() for links in counts) < 2 * len(rows)
