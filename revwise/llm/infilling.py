"""Documents rearranged for training to fill in a missing middle.

A text is cut at two line ends, and its middle moves to the end behind marks. The cuts
are found in an indexable skip list over the lines: the bottom lane has one link for
each line, every lane above has one for each ``STRIDE`` links below, and each link knows
how many lines and how many code points it spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.words import chunks

STRIDE = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class LineIndex:
    """Skip list over the lines of a text; each lane lists the lines and the code points that its links span."""

    def __init__(self, text: str):
        chars = [len(line) + 1 for line in text.split("\n")]
        chars[-1] -= 1
        if not chars[-1]:  # nothing follows the last line feed
            chars.pop()
        self.lines = len(chars)
        self.lanes = [([1] * len(chars), chars)]
        while len(chars) > STRIDE:
            self.lanes.append(tuple([sum(widths[i:i + STRIDE]) for i in range(0, len(chars), STRIDE)] for widths in self.lanes[-1]))
            chars = self.lanes[-1][1]

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` lines."""
        link = found = 0
        for lines, chars in reversed(self.lanes):
            while link < len(lines) and lines[link] <= rank:
                rank -= lines[link]
                found += chars[link]
                link += 1
            link *= STRIDE
        return found


def rearranged(doc_id: int | None, text: str, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle, and the output for one text."""
    index = LineIndex(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, "plain", None, None, text
    begin, end = (index.offset(rank) for rank in sorted((first % (index.lines + 1), second % (index.lines + 1))))
    prefix, middle, suffix = PREFIX + text[:begin], MIDDLE + text[begin:end], SUFFIX + text[end:]
    if order % 100 < suffix_first:
        return index.lines, "spm", begin, end - begin, suffix + prefix + middle
    return index.lines, "psm", begin, end - begin, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``docs`` (doc_id, text), and of these ``suffix_first`` percent with the suffix in front.

    Returns one row per row: doc_id, n (lines), form, prefix_chars, middle_chars and
    output. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``: a text left as it is, since it was not chosen, is null or empty, or holds
    a mark. Both cuts fall on line ends and depend on seed and doc_id alone, so repeated
    rows come out equal; rows without doc_id share their choices.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for part in chunks(batch):
                rows = [(doc_id, *rearranged(doc_id, text or "", seed, percent, suffix_first))
                        for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text behind an output of ``fill_in_middle``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents rearranged for infilling, and of the texts rebuilt from them."""
    rows = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
