"""Toxicity scores. All insults and texts here are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from itertools import product

import numpy as np
import pytest

from revwise.llm.toxicity import LOOKALIKES, SHORTENED, Restorer, learn_scores, letter_counts, letter_model, toxicity_scores

INSULTS = ["blockhead", "numbskull", "dimwit"]
DISGUISED = ["bl0ckh3ad", "n u m b s k u l l", "diiimwit", "d1mw1t"]
CLEAN = "the river runs past a quiet village where people read books and plant trees in spring".split()


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(4)
    docs, labels = [], []
    for i in range(1500):
        text = pick.choices(CLEAN, k=30)
        toxic = i % 5 == 0
        if toxic:
            text[pick.randrange(30)] = pick.choice(INSULTS if i % 3 else DISGUISED)
        docs.append((i, " ".join(text), toxic))
        labels.append((i, int(toxic)))
    docs += [(5000, None, False), (5001, "", False), (None, "a dimwit", True)]
    labels += [(1, None), (9999, 1), (0, 1), (None, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, score boolean"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_restored_words(tables):
    restorer = Restorer(letter_model(letter_counts(tables[0])))
    assert sorted(restorer.words("a bl0ckh3ad! n u m b s k u l l, diiimwit d1mw1t and 1984 trees")) == ["blockhead", "dimwit", "dimwit", "numbskull"]
    assert sorted(restorer.words("7r33$ p@$+ !n 1984! (12:30)")) == ["in", "past", "trees"]
    assert restorer.words("") == [] and restorer.restore("***") == ""


def test_restored_words_match_all_letter_choices(tables):
    model = letter_model(letter_counts(tables[0]))
    restorer = Restorer(model)

    def chance(letters, cost):
        codes = [26, 26, 26, *(ord(c) - 97 for c in letters), 26]
        return cost + sum(model[tuple(codes[i:i + 4])] for i in range(len(codes) - 3))

    def expansions(word):
        parts = []
        for run in re.finditer(r"(.)\1*", word):
            letters = run[1] if run[1].isalpha() else LOOKALIKES.get(run[1], "")
            parts.append([(c * n, SHORTENED * (n == 1 and len(run[0]) == 2)) for c in letters for n in {1: (1,), 2: (2, 1)}.get(len(run[0]), (1, 2))] or [("", 0.0)])
            if run[1] == "!" and run.end() == len(word):
                parts[-1].append(("", 0.0))
        return product(*parts)

    pick = random.Random(2)
    for _ in range(150):
        word = "".join(pick.choices("trevi1!|35$a0", k=pick.randrange(1, 8)))
        scores = {}
        for parts in expansions(word):
            letters = "".join(text for text, _ in parts)
            scores[letters] = max(scores.get(letters, -np.inf), chance(letters, sum(cost for _, cost in parts)))
        assert scores[restorer.best(word)] == pytest.approx(max(scores.values()))


def test_held_out_documents(tables):
    docs, labels = tables
    rows = toxicity_scores(docs, labels).collect()
    truth = {r.doc_id: r.score for r in docs.collect()}
    assert len(rows) == len(truth)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.99
    assert {r.score for r in rows if r.doc_id in (5000, 5001)} == {min(r.score for r in rows)}


def test_without_toxic_labels_or_rows(tables):
    docs, labels = tables
    score = learn_scores(docs.limit(50), labels.where("toxic = 0"))
    assert {r[0] for r in docs.limit(50).select(score("text")).collect()} == {0.0}
    assert toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0
