"""Licence notices within texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from revwise.llm.licenses import TEMPLATES, find_licenses


def dice(a, b):
    pairs = [Counter(zip(w, w[1:])) for w in (re.findall(r"\w+", t.lower()) for t in (a, b))]
    return 2 * (pairs[0] & pairs[1]).total() / (pairs[0].total() + pairs[1].total())


def test_headers_and_texts_in_longer_documents(spark):
    gnu = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# * Redistributions of source code must retain the above copyright notice, this
#   list of conditions and the following disclaimer.
# * Redistributions in binary form must reproduce the above copyright notice,
#   this list of conditions and the following disclaimer in the documentation
#   and/or other materials provided with the distribution.
# THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED
# WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
# MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
    opening = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <http://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
    around = "some other words of the page and more in the text " * 40
    docs = spark.createDataFrame([(i, around + t + "\n" + around) for i, t in enumerate([gnu, bsd, opening, ""])], "doc_id long, text string")
    got = {r.doc_id: [f.license for f in r.licenses] for r in find_licenses(docs).collect()}
    assert got == {0: ["GPL-2.0"], 1: ["BSD-2-Clause"], 2: ["GPL-3.0"], 3: []}


def test_notices(spark):
    changed = "This work is licensed under GNU General Public License, version 3."
    texts = [*(f"Ünrelated line\nlicense. {text} More words" for _, text in TEMPLATES), f"a\n{changed}\nb released UNDER the mit license",
             "Under the license of the public, released work is free.", None, "", "MIT"]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    got = {r.doc_id or 0: r.licenses for r in find_licenses(docs).collect()}
    for i, (name, text) in enumerate(TEMPLATES):
        best = max(got[i], key=lambda found: found.dice)
        assert (best.license, best.dice) == (name, 1)
        assert re.findall(r"\w+", texts[i].encode()[best.start:best.end].decode()) == re.findall(r"\w+", text)
    n = len(TEMPLATES)
    assert [f.license for f in got[n]] == ["GPL-3.0", "MIT"]
    assert got[n][0].dice == pytest.approx(dice(changed, "This work is licensed under the GNU General Public License, version 3."))
    assert [got[i] for i in range(n + 1, len(texts))] == [[]] * 4
    assert find_licenses(docs.limit(0)).count() == 0


def best_passages(text, templates, threshold):
    """Every run of words against every template; the best come first, and later ones may not overlap them."""
    words = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"\w+", text)]
    found = []
    for number, (_, template) in enumerate(templates):
        for i in range(len(words)):
            for j in range(i + 1, len(words)):
                score = dice(template, " ".join(w for w, *_ in words[i:j + 1]))
                if score >= threshold:
                    found.append((-score, i - j, number, i, j))
    chosen = []
    for one in sorted(found):
        if all(one[4] - 1 < c[3] or c[4] - 1 < one[3] for c in chosen):
            chosen.append(one)
    return sorted((words[i][1], words[j][2], templates[number][0], -score) for score, _, number, i, j in chosen)


def test_passages_match_an_exhaustive_search(spark):
    templates = (("A", "free to use and share by all"), ("B", "free to use"), ("C", "share share share alike and alike"))
    pick = random.Random(6)
    texts = [" ".join(pick.choices("free to use and share by all alike now".split(), k=pick.randrange(30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_licenses(docs, templates, 0.7).collect():
        got = [(f.start, f.end, f.license, pytest.approx(f.dice)) for f in r.licenses]
        assert got == best_passages(texts[r.doc_id], templates, 0.7)


def test_licence_texts_without_their_opening(spark):
    text = """  0. Definitions.

  "This License" refers to version 3 of the GNU General Public License.

  "Copyright" also means copyright-like laws that apply to other kinds of works"""
    apache = """      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document."""
    docs = spark.createDataFrame([(0, text), (1, apache)], "doc_id long, text string")
    assert {r.doc_id: [f.license for f in r.licenses] for r in find_licenses(docs).collect()} == {0: ["GPL-3.0"], 1: ["Apache-2.0"]}
