"""Syncmer fingerprints, and the edited texts they are compared with."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from revwise.llm.fingerprints import INNER, KEPT, OUTER, anchors, edited_fingerprints, fingerprint, likeness


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdéfgh", k=pick.randrange(2, 9))) for _ in range(n))


def test_anchors_depend_on_their_run_alone():
    text = words(1, 80)
    whole = anchors(np.frombuffer(text.encode("utf-32-le"), "<u4")).tolist()
    single = [anchors(np.frombuffer(text[i:i + OUTER].encode("utf-32-le"), "<u4")).tolist() for i in range(len(text) - OUTER + 1)]
    assert whole == [a for run in single for a in run]
    assert 0.1 < len(whole) / len(text) < 0.3  # two of the twelve inner runs lie at an edge
    assert INNER < OUTER


def naive_anchors(text):
    """Runs of ``OUTER`` signs whose inner run with the smallest hash is their first or last."""
    def inner(run):
        value = ord(run[0])
        for c in run[1:]:
            value = (value * 0x01000193 + ord(c)) % 2**32
        value = (value ^ value >> 15) * 0x2C1B3C6D % 2**32
        return value ^ value >> 12

    for i in range(len(text) - OUTER + 1):
        hashes = [inner(text[j:j + INNER]) for j in range(i, i + OUTER - INNER + 1)]
        if min(hashes) in (hashes[0], hashes[-1]):
            yield text[i:i + OUTER]


def naive_likeness(x, y):
    """Longest common subsequence over the number of anchors that either side has, among the smallest."""
    both = sorted({*x, *y})[:KEPT if KEPT in (len(x), len(y)) else None]
    x, y = ([a for a in side if a in both] for side in (x, y))
    lengths = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, a in enumerate(x):
        for j, b in enumerate(y):
            lengths[i + 1][j + 1] = lengths[i][j] + 1 if a == b else max(lengths[i][j + 1], lengths[i + 1][j])
    return lengths[-1][-1] / len(both)


def test_anchors_and_likeness_match_naive_versions():
    for seed in range(12):
        text = words(seed, 20 + 12 * seed)
        runs, found = list(naive_anchors(text)), anchors(np.frombuffer(text.encode("utf-32-le"), "<u4")).tolist()
        assert len(runs) == len(found) and len(set(zip(runs, found))) == len(set(runs)) == len(set(found))
        other = text[:len(text) - len(text) // 4] + words(seed + 50, 99)[:len(text) // 4]
        x, y = fingerprint(text), fingerprint(other)
        assert likeness(x, y) == naive_likeness(x.tolist(), y.tolist())


def test_likeness_follows_shared_text():
    text, other = words(2, 1500), words(3, 1500)
    half = likeness(fingerprint(text), fingerprint(text[:len(text) // 2] + other[:len(text) // 2]))
    assert likeness(fingerprint(text), fingerprint(text)) == 1 and likeness(fingerprint(text), fingerprint(other)) < 0.05
    assert 0.15 < half < 0.55
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_short_texts_differ():
    for n in range(1, 2 * OUTER):
        texts = [words(seed, 20)[:n] for seed in range(40, 60)]
        for x, y in zip(texts, texts[1:]):
            assert len(fingerprint(x)) and likeness(fingerprint(x), fingerprint("")) == 0
            assert x == y or likeness(fingerprint(x), fingerprint(y)) < 1


def test_every_row_meets_the_next(spark):
    texts = [words(i, i % 40) for i in range(150)] + [None, "", "x", "é" * 9]
    for ids in (range(len(texts)), [None, None, 4, 4, *range(4, len(texts))], [3]):
        rows = list(zip(ids, texts))
        docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, place string").repartition(4)
        order = sorted(((-1 if i is None else i), t or "") for i, t in rows)
        want = []
        for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
            edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
            want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), likeness(fingerprint(text), fingerprint(after))))
        got = [(-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256, r.near_next) for r in edited_fingerprints(docs).collect()]
        assert sorted(got) == sorted(want)
    assert edited_fingerprints(docs.limit(0)).count() == 0
