"""Token counts and packed sequences against the vocabulary's own library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revwise.llm.packing import pack
from revwise.llm.token_counts import count_tokens
from revwise.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, digest string, n_tokens string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def odd_texts():
    """Made-up texts of runs of signs, spaces, accents and special strings."""
    pick = random.Random(5)
    texts = ["".join(pick.choice(["a", "b1", " ", "\n", "\t", "é", "你", "'s", "!", "<|endoftext|>"]) for _ in range(pick.randrange(60)))
             for _ in range(300)]
    return [*texts, None, "", "same", "same", "word " * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    own = Tokenizer.from_file(os.path.join(FOLDER, name))
    texts = [t or "" for t in odd_texts()]
    want = [np.array(own.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert Encoder(os.path.join(FOLDER, name))(texts) == want


def test_counts_and_reuse_of_the_cache(spark, scratch):
    texts = odd_texts()
    docs = spark.createDataFrame([(i or None, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    path, cache = os.path.join(FOLDER, "byte_bpe_50k.json"), f"{scratch}/cache"
    own = Tokenizer.from_file(path)
    sizes = [len(own.encode(t or "", add_special_tokens=False).ids) for t in texts]
    want = sorted((i or 0, len((t or "").encode()), n, n > 1024) for (i, t), n in zip(enumerate(texts), sizes, strict=True))
    for _ in range(2):
        assert sorted((r[0] or 0, *r[1:]) for r in count_tokens(docs, path, cache).collect()) == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert count_tokens(docs.limit(0), path, cache).count() == 0


def test_pieces_rebuild_every_document(spark):
    texts = odd_texts() * 3
    docs = spark.createDataFrame([(i or None, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = pack(docs, path, size=256).collect()
    own, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id or 0].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for row in sorted(by_doc[i], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:at].tobytes())
        assert at == len(ids)
    for pieces in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1]
    assert sorted(sum(n for _, n in pieces) for pieces in by_sequence.values())[1:] == [256] * (len(by_sequence) - 1)
    assert pack(docs.limit(0), path).count() == 0
