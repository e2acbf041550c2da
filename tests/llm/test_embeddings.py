"""Links between vectors against all pairs."""

from __future__ import annotations

import numpy as np

from revwise.llm import embeddings
from revwise.llm.embeddings import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string"


def brute_force(rows):
    def usable(v):
        return v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v)

    near = [[i != j and usable(a) and usable(b) and len(a) == len(b)
             and np.dot(np.float64(np.float32(a)), np.float32(b)) >= 0.95 * np.linalg.norm(np.float64(np.float32(a))) * np.linalg.norm(np.float64(np.float32(b)))
             for j, (_, b, _) in enumerate(rows)] for i, (_, a, _) in enumerate(rows)]
    root = list(range(len(rows)))
    for _ in rows:
        for i, row in enumerate(near):
            for j, linked in enumerate(row):
                if linked:
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], sum(near[i]), least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 60)
    pick = np.random.default_rng(3)
    centers = pick.normal(size=(12, 20))
    vectors = [(centers[i % 12] + pick.normal(size=20) * 0.22).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] + [1.0] * 19, [float("inf")] + [1.0] * 19, [1.0], [2.0], vectors[0], vectors[0]]
    rows = [(500 - i, v, "x") for i, v in enumerate(vectors + odd)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_no_rows_and_no_usable_vectors(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, [0.0], "x")], SCHEMA)
    assert sorted(map(str, map(tuple, near_duplicate_vectors(docs).collect()))) == ["(1, 0, 1, True)", "(None, 0, None, True)"]
    assert near_duplicate_vectors(docs.limit(0)).count() == 0


def test_tiles_of_clustered_vectors_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(16, 12))
    rows = [(i, (centres[i % 16] + rng.normal(size=12) * 0.12).tolist(), "x") for i in range(640)]
    shipped = []
    monkeypatch.setattr(embeddings, "_blocks", lambda *a, blocks=embeddings._blocks: shipped.append(blocks(*a)) or shipped[-1])
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links.tolist())) and links.sum() > 1000
    assert shipped[0][0].count() < 640 * 16 / 2  # all pairs of 16 blocks would take each vector 16 times
