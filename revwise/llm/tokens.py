"""Token ids of texts by the vocabulary files of public tokenizers.

A file ending in .json is read by the tokenizers library, one ending in .model by
sentencepiece. Ids are exactly those of the library for the whole text, without
added begin or end tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

# How byte-level vocabularies cut a text before merging: endings, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes texts to ids, each text as packed unsigned 32-bit numbers, little-endian.

    For byte-level vocabularies whose merges are ordered like their ids, tiktoken
    applies the same merges about four times faster. Texts that hold one of the
    vocabulary's special strings go through the vocabulary's own library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = self.ranked = None
        if path.endswith(".model"):
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer
        if isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and not self.tokenizer.normalizer:
            added = self.tokenizer.get_added_tokens_decoder().values()
            self.special = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
            self.ranked = _ranked(json.loads(self.tokenizer.to_str())["model"])

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.ranked:
            return self.by_library(texts)
        encode, special = self.ranked.encode_ordinary, self.special.search
        return [self.by_library([t])[0] if special(t) else array("I", encode(t)).tobytes() for t in texts]

    def by_library(self, texts: list[str]) -> list[bytes]:
        """Ids by the library that the file belongs to."""
        if self.model:
            return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _ranked(model: dict):
    """The byte-level merges for tiktoken, or None where their order is not that of the ids."""
    import tiktoken

    # Each byte stands in the file as one character: printable ones as themselves, others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][piece] for piece in merged]
    if model["type"] != "BPE" or model.get("ignore_merges") or any(a >= b for a, b in zip(ids, ids[1:])):
        return None
    ranks = {bytes(map(to_byte.__getitem__, piece)): model["vocab"][piece] for piece in [*to_byte, *merged]}
    return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each worker."""
    return Encoder(path)
