"""Packing of documents into token sequences of a fixed length.

Every partition keeps a bounded number of open sequences. A piece goes to the open
sequence that it fills best. When it fits none, the fullest is topped up with the
start of the piece and emitted full, and the rest of the piece opens a new one. At
the end a partition joins its open sequences into full ones. The rest of each
partition, less than one sequence, is merged with those of others.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.tables import stored
from revwise.llm.tokens import encoder
from revwise.llm.words import chunks

OPEN = 64
MERGED = 256

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_FIELDS = pa.schema([(name, pa.int64()) for name in PIECE.replace(" long", "").split(", ")] + [("ids", pa.binary())])


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into sequences of ``size`` ids."""

    def __init__(self, size: int, first_id: int, open_sequences: int = OPEN):
        self.size, self.next_id, self.limit = size, first_id, open_sequences
        self.open: list[tuple[int, int]] = []  # room left and key of each open sequence, by room
        self.pieces: dict[int, list] = {}
        self.rows: list[tuple] = []
        self.opened = 0

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        """Place a piece; whole sequences of a long document are emitted at once."""
        full = 4 * self.size
        while len(ids) >= full:
            self.emit([(doc_id, start, ids[:full], total)])
            start, ids = start + self.size, ids[full:]
        if not ids:
            return
        length = len(ids) // 4
        best = bisect_left(self.open, (length, -1))
        if best < len(self.open):
            room, key = self.open.pop(best)
            self.put(key, room, (doc_id, start, ids, total))
        elif len(self.open) < self.limit:
            self.opened += 1
            self.pieces[self.opened] = []
            self.put(self.opened, self.size, (doc_id, start, ids, total))
        else:
            room, key = self.open.pop(0)
            self.put(key, room, (doc_id, start, ids[:4 * room], total))
            self.add(doc_id, start + room, ids[4 * room:], total)

    def put(self, key: int, room: int, piece: tuple) -> None:
        self.pieces[key].append(piece)
        room -= len(piece[2]) // 4
        if room:
            insort(self.open, (room, key))
        else:
            self.emit(self.pieces.pop(key))

    def emit(self, pieces: list, keep_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset, ids if keep_ids else None))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self, keep_ids: bool) -> None:
        """Join what is still open, fullest first, into full sequences and at most one partial one."""
        rest = [piece for _, key in self.open for piece in self.pieces.pop(key)]
        self.open, last, room = [], [], self.size
        for doc_id, start, ids, total in rest:
            while ids:
                last.append((doc_id, start, ids[:4 * room], total))
                start, ids, room = start + len(last[-1][2]) // 4, ids[4 * room:], room - len(last[-1][2]) // 4
                if not room:
                    self.emit(last)
                    last, room = [], self.size
        if last:
            self.emit(last, keep_ids)

    def take(self) -> pa.RecordBatch:
        """The rows emitted since the last call."""
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(_FIELDS)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], schema=_FIELDS)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the ids of all documents, each followed by ``end_id``, into sequences of ``size`` ids.

    ``docs`` has doc_id and text; a null text is empty and gives the end id alone.
    Returns one row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id
    and offset in the sequence. All sequences but one for every 256 partitions are
    full. Repeated rows and repeated or null ids are packed like any others. The
    pieces are written once, so a lost executor cannot change a packing in use.
    """
    end = end_id.to_bytes(4, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        packer = Packer(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in chunks(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts), strict=True):
                    packer.add(doc_id, 0, ids + end, len(ids) // 4 + 1)
                yield packer.take()
        packer.finish(keep_ids=True)
        yield packer.take()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        packer = Packer(size, (1 << 62) + (key[0].as_py() << 33))
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            packer.add(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
        packer.finish(keep_ids=False)
        return pa.Table.from_batches([packer.take()]).drop_columns("ids")

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fill, f"{PIECE}, ids binary"), "pieces")
    group = F.shiftright("sequence_id", 33).cast("long") / MERGED
    rest = rows.where("ids is not null").groupBy(F.floor(group).alias("group")).applyInArrow(merge, PIECE)
    return rows.where("ids is null").drop("ids").union(rest)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
