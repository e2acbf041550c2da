"""Secret spans. All credentials here are made up for the test."""

from __future__ import annotations

import math
import random
import time
from itertools import combinations

import pytest

from revwise.llm import secrets
from revwise.llm.secrets import common_words, find_secrets, guess_bits, secret_mask, secret_spans, word_bits

WORDS = word_bits([])


def test_known_patterns():
    hexes = "0123456789abcdef" * 2
    text = f"é AKIA{'B2' * 8} PASSWD = \"{hexes}\" token:abc secret=token:abcdefg x{hexes[:23]}"
    assert secret_spans(text, WORDS) == [("access", 2, 22), ("assign", 23, 65), ("hex", 33, 65)]
    assert secret_spans("\u017fecret=abcdefgh to\u212aen=abcdefgh", WORDS) == []  # the long s and the Kelvin sign are other letters
    assert secret_spans("", WORDS) == []


def test_guessed_values_add_spans():
    text = "my passphrase is 'x$9Kq!vT2#mZ' but the pwd: password123 and pin"
    assert secret_spans(text, WORDS) == [("guess", 18, 30)]


def test_values_that_go_on_after_a_known_pattern(spark):
    text = "password=Tr0ub4dor&3xK#9q and token=abcdefg1234567."
    assert secret_spans(text, WORDS) == [("assign", 0, 18), ("guess", 9, 25), ("assign", 30, 51)]
    docs = spark.createDataFrame([(text,)], "text string")
    masked = docs.select(secret_mask(docs)("text")).first()[0]
    assert masked == "[secret] and [secret]"


def segment_bits(value, begin, end):
    """Bits of one part of a split: a sign, a common word, a date, a repeat or a keyboard walk."""
    part, low = value[begin:end], value[begin:end].lower()
    found = [secrets._DATE.fullmatch(low) and 15.0, WORDS.get(low) and WORDS[low] + 2 * (part != low)]
    if len(low) > 2:
        found += [len(set(low)) == 1 and SIGN + math.log2(len(low)),
                  all(a + b in secrets._NEXT for a, b in zip(low, low[1:])) and 6 + math.log2(len(low))]
    return min((bits for bits in found if bits), default=SIGN if len(low) == 1 else math.inf)


SIGN = math.log2(10 + 52)


def test_cheapest_split_matches_all_splits():
    pick = random.Random(8)
    parts = ["a", "aaa", "aaaaaa", "admin", "Pass", "qwe", "rty", "123", "2024", "12", "x", "K", "19991231", "dcba"]
    for _ in range(150):
        value = "".join(pick.choices(parts, k=3))[:9] + "aB1"
        cuts = (([0, *inner, len(value)]) for k in range(len(value)) for inner in combinations(range(1, len(value)), k))
        cheapest = min(sum(segment_bits(value, a, b) for a, b in zip(cut, cut[1:])) for cut in cuts)
        assert guess_bits(value, WORDS) == pytest.approx(cheapest)


def test_cheapest_split_of_long_repeats_and_walks():
    for value in ("Bx1" + "a" * 90 + "dmin" + "a" * 70 + "bcdefg", "qwertyuiop" * 4 + "trewq" + "0123456789" * 9 + "2024aB"):
        best = [0.0] + [math.inf] * len(value)
        for end in range(1, len(value) + 1):
            best[end] = min(best[i] + segment_bits(value, i, end) for i in range(end))
        assert guess_bits(value, WORDS) == pytest.approx(best[-1])
        assert guess_bits(value, WORDS, 20.0) == 20.0


def test_sentences_hold_no_secret(spark):
    texts = ["The secret is perseverance", "The token is processed.", "Credentials: perseverance", "A password is well-established here",
             "my perseverance was processed, and perseverance won"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(not r.secrets for r in find_secrets(docs).collect())
    assert common_words(docs) == ["perseverance", "the"] and common_words(docs, 1) == []


def test_time_grows_with_the_length():
    def seconds(text):
        began = time.process_time()
        secret_spans(text, WORDS)
        return time.process_time() - began

    text = "password=abcdef12345 token: 'zK$93kd!x' " * 1000
    assert seconds(text * 8) < 20 * seconds(text) + 0.2
    assert seconds("password is " + "x9$" * 1_000_000) < 5


def test_rows_nulls_and_masks(spark):
    key = "AKIA" + "C3" * 8
    docs = spark.createDataFrame([(1, f"a {key} b", "x"), (1, None, "x"), (None, "", "x")], "doc_id long, text string, secrets string")
    rows = find_secrets(docs).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in rows) == [(0, []), (1, []), (1, [("access", 2, 22)])]
    assert {r[0] for r in docs.select(secret_mask(docs)("text")).collect()} == {"a [secret] b", None, ""}
    assert find_secrets(docs.limit(0)).count() == 0
