"""Hashes of the words and word shingles of many texts at once.

The functions work on the UTF-8 bytes of an Arrow string column, so a batch of
texts costs a few numpy passes and no Python work per word. Null texts count as
empty. Two different words or shingles share a 64-bit hash only by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# White space that separates words: the space and the characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything but ASCII letters, digits and the bytes of longer characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64.

    Those for a chunk of usual size are kept; a longer text has its own made.
    """
    def made(size: int) -> list[np.ndarray]:
        steps = (np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return [np.multiply.accumulate(np.append(np.uint64(1), step[1:])) for step in steps]

    if n > CHUNK_BYTES + 1:
        return tuple(made(n))
    if len(_powers[0]) < n:
        _powers[:] = made(CHUNK_BYTES + 1)
    return _powers[0][:n], _powers[1][:n]


def chunks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``max_bytes`` of text, so that work arrays stay small."""
    if not batch.num_rows:
        return
    ends = utf8(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together and the offset at which each begins, plus the end."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Start and end byte of every word, and the index of each text's first word, plus the end."""
    inside = ~separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every word, ignoring the case of ASCII letters."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as one shingle.
    """
    n = len(words)
    counts = np.diff(first)
    runs = np.zeros(n, np.uint64)
    usable = max(n - size + 1, 0)
    for i in range(size):
        runs[:usable] = mix(runs[:usable] + words[i:i + usable]) + np.uint64(i)
    keep = np.zeros(n + 1, np.int64)
    np.add.at(keep, first[:-1][counts >= size], 1)
    np.add.at(keep, (first[1:] - size + 1)[counts >= size], -1)
    inside = np.cumsum(keep[:n]) > 0
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[row])
        with np.errstate(over="ignore"):
            for word in words[first[row]:first[row + 1]]:
                value = mix(value * np.uint64(3) + word)
        runs[first[row]], inside[first[row]] = value, True
    total = np.zeros(n + 1, np.int64)
    np.cumsum(inside, out=total[1:])
    return runs[inside], total[first]


def text_shingles(column: pa.Array, size: int, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of every text of a column, repeats included, and where each text's begin."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets, separators)
    return shingle_hashes(word_hashes(data, starts, ends), first, size)
