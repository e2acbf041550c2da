"""Filter interactions against applying the filters one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pyarrow as pa

from revwise.llm.filter_audit import audit_filters, text_counts


def naive_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return (len(words), len(set(words)), len(text or ""), len(re.findall("[A-Z]", text or "")), len(re.findall(r"[#$%&*|]", text or "")))


def test_counts_match_regular_expressions():
    pick = random.Random(3)
    texts = [None, "", " ", "a", "é", "😀 😀 x", "#", *("".join(pick.choices("aB é😀\n\t\x0b\x1c#|", k=pick.randrange(60))) for _ in range(300)), ""]
    found = text_counts(pa.array(texts))
    assert list(zip(*(found[c] for c in ("words", "distinct", "characters", "capitals", "symbols")), strict=True)) == list(map(naive_counts, texts))


def brute_force(docs, labels):
    fails, least = {}, {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for i, (doc_id, text, *_) in enumerate(docs):
        words, distinct, characters, capitals, symbols = naive_counts(text)
        fails[i] = {name for name, fail in zip("ABCDE", (
            words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * characters, symbols > 0,
            doc_id is not None and doc_id > least[text or ""]), strict=True) if fail}
    for part in {d[2] or "" for d in docs}:
        mine = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        rows = []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                removed_by[name] += len(gone)
                tagged = [labels.get(docs[i][0], (0, 0)) for i in gone]
                rows.append((part, "".join(order), step, len(left), len(gone), sum(name in fails[i] for i in mine) - len(gone),
                             sum(fails[i] == {name} for i in mine), sum(q == 1 for q, _ in tagged), sum(t == 1 for _, t in tagged)))
        yield from (row + (removed_by[row[1][row[2] - 1]],) for row in rows)


def test_audit_matches_filtering_in_every_order(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(pick.choice((20, 400)))], k=pick.choice((10, 60)))) + pick.choice(("", "#", " ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
             for _ in range(60)] + [None, ""]
    docs = [(i, pick.choice(texts), pick.choice(("a", "b", None, "")), 0, "x") for i in range(300)]
    docs += [docs[3], (None, texts[0], "a", 0, "x"), (8, docs[8][1], "c", 0, "x")]
    labels = {i: (pick.choice((0, 1, None)), pick.choice((0, 1))) for i in range(0, 300, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, quality int, part string")
    marks = spark.createDataFrame([(i, *v, "y") for i, v in labels.items()], "doc_id long, quality int, toxic int, text string")
    got = audit_filters(table, marks).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, labels))
    assert audit_filters(table.limit(0), marks.limit(0)).count() == 0
