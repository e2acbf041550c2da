"""Secrets in texts: known patterns, and values of credential fields that are hard to guess.

A value that follows a word such as "password" is judged by the cheapest way to
guess it: split into common words, dates, repeats, keyboard walks and arbitrary
characters, each with its number of guesses. Placeholders and plain words are cheap,
real secrets are not. Which words are common is counted over all texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revwise.llm.tables import stored
from revwise.llm.words import chunks

KINDS = ("assign", "access", "hex", "guess")
GUESS_BITS = 36.0
# Size of the table of common words.
WORDS = 50_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_FIELD = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|credentials?|private[ _-]?key)["']?\s*([:=]|=>|\bis\b)\s*["'`]?([^\s"'`,;<>]{6,})""", re.IGNORECASE | re.ASCII)
# Digits, and signs that ordinary words do not hold.
_MIXED = re.compile(r"[\d#$%&*+=@^_~|!\\]")
_WORD = re.compile(r"[^\W\d_]{3,24}")

# Words that people use in passwords, placeholders and code, by how soon a guesser tries them.
COMMON = """password pass admin root user guest login welcome test example sample changeme letmein secret token key api none null true false
default dragon monkey master love summer winter spring autumn sunshine princess football baseball shadow hello world computer
internet service server database config string value your enter here value required optional access account system public private
the and for not with this that from have are was be will can set new old my is""".split()
LONGEST = 24
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
# Neighbouring keys along the rows of a keyboard, the alphabet and the digits.
_WALKS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "01234567890"]
_NEXT = {a + b for row in _WALKS for a, b in [*zip(row, row[1:]), *zip(row[::-1], row[::-1][1:])]}


def word_bits(words: list[str]) -> dict[str, float]:
    """Guesses, as a binary logarithm, for each of ``COMMON`` and then of ``words``, most common first."""
    return {word: math.log2(i + 2) for i, word in reversed(list(enumerate([*COMMON, *words])))}


def guess_bits(value: str, words: dict[str, float], enough: float = math.inf) -> float:
    """Binary logarithm of the guesses that the cheapest split of ``value`` needs.

    ``words`` gives the bits of common words, of at most ``LONGEST`` letters. Any amount
    from ``enough`` on may be returned as ``enough``, which ends the search early.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:  # a few capitals have two small letters
        low = value
    digits, letters = any(c.isdigit() for c in value), sum((any(c.islower() for c in value), any(c.isupper() for c in value)))
    per_sign = math.log2(10 * digits + 26 * letters + 33 * (not value.isalnum()) or 1)
    best = [0.0] + [math.inf] * n
    cheap = run = walk = 0  # the last end that costs less than enough; ends of the repeat and the walk that hold the start
    for i in range(n):
        if i > cheap:
            return enough
        steps = [(i + 1, per_sign)]
        for end in range(i + 3, min(n, i + LONGEST) + 1):
            if (word := low[i:end]) in words:
                steps.append((end, words[word] + (0 if value[i:end] == word else 2)))
        if date := _DATE.match(low, i):
            steps += [(end, 15.0) for end in range(i + 4, date.end() + 1) if _DATE.fullmatch(low, i, end)]
        if i >= run:
            begin, run = i, i + 1
            while run < n and low[run] == low[i]:
                run += 1
        if i >= walk - 1:
            first, walk = i, i + 1
            while walk < n and low[walk - 1:walk + 1] in _NEXT:
                walk += 1
        # Words and dates reach at most LONGEST signs into a repeat or walk from either side, so no other cuts can pay.
        if i - begin <= LONGEST:
            steps += [(end, per_sign + math.log2(end - i)) for end in range(max(i + 3, run - LONGEST), run + 1)]
        if i - first <= LONGEST:
            steps += [(end, 6 + math.log2(end - i)) for end in range(max(i + 3, walk - LONGEST), walk + 1)]
        for end, bits in steps:
            if best[i] + bits < best[end]:
                best[end] = best[i] + bits
                if best[end] < enough:
                    cheap = max(cheap, end)
    return min(best[n], enough)


def secret_spans(text: str, words: dict[str, float]) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret, by start and then in the order of ``KINDS``.

    A guessed value is left out where a known pattern covers all of it. Patterns stop at
    signs that passwords may hold, so a value may also overlap a pattern's span and go on.
    What follows "is" counts only if it holds digits or signs, as sentences go on there.
    """
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found.sort()
    starts, reached = [start for start, *_ in found], list(accumulate((end for *_, end in found), max))
    for m in _FIELD.finditer(text):
        value = m[2].rstrip(".!?)")
        start, end = m.start(2), m.start(2) + len(value)
        known = bisect_right(starts, start)
        covered = known and reached[known - 1] >= end
        prose = m[1].lower() == "is" and not _MIXED.search(value)
        if len(value) >= 6 and not covered and not prose and guess_bits(value, words, GUESS_BITS) >= GUESS_BITS:
            found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def common_words(docs: DataFrame, size: int = WORDS) -> list[str]:
    """The most common words of three letters or more in all texts, at most ``size``, credential fields left out.

    Words about as common as each other are taken together or not at all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in chunks(batch):
                for text in part.column("text").to_pylist():
                    found.update(_WORD.findall(_FIELD.sub(" ", text or "").lower()))
                if len(found) > 200_000:
                    yield counted()
                    found.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 1").withColumn("level", F.floor(8 * F.log2("n")).cast("int")), "word-counts")
    # Only words of the levels that fit into the table go to the driver; there are a few hundred levels.
    least, left = 1 << 30, size
    for level, words in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):
        if (left := left - words) < 0:
            break
        least = level
    return [row.word for row in counts.where(F.col("level") >= least).orderBy(F.desc("n"), "word").collect()]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Columns doc_id and secrets (array of kind, start, end) for every row of ``docs`` (doc_id, text).

    Null and empty texts have no secrets; repeated rows and null ids each give a row. No
    documents give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        words = word_bits(shared.value)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(text.as_py() or "", words)]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "secrets"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def secret_mask(docs: DataFrame) -> Callable[[str], Column]:
    """Learn the common words of ``docs``; returns a function that replaces every secret of a text column by ``[secret]``.

    Null stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs))

    def mask(text: str, words: dict[str, float]) -> str:
        spans, parts, at = secret_spans(text, words), [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    @F.pandas_udf(StringType())
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = word_bits(shared.value)
        for texts in batches:
            yield texts.map(lambda text: mask(text, words), na_action="ignore")

    return masked


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the known patterns' spans, and all spans, for every document."""
    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    rows = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", *map(number, KINDS[:3]),
                       F.sha2(joined(F.filter("secrets", lambda s: s.kind != "guess")), 256).alias("base_sha256"),
                       joined(F.col("secrets")).alias("spans"))
