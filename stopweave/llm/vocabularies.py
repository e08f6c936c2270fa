"""Fast encoders for published vocabulary files, and the bytes that each of their tokens stands for.

Files are read where a job is planned and sent to the tasks as bytes, so that
executors need no copy of them. Each worker process builds an encoder once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from stopweave.llm.bpe import SPLIT, _byte_characters


class ByteTokens:
    """A byte-level BPE vocabulary, whose merges are in the order of its ids."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        byte_of = _byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        ids = [spec["model"]["vocab"][m] for m in merged]
        if spec["normalizer"] or ids != sorted(ids):
            raise ValueError("only byte-level BPE vocabularies without a normalizer, numbered in merge order, are supported")
        self.encoder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.labels = [b""] * self.encoder.n_vocab
        for label, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.labels[i] = label

    def encode(self, text: str) -> list[int]:
        """Token ids; a special token's name in the text becomes that token."""
        return self.encoder.encode(text, allowed_special="all")

    def encode_plain(self, text: str) -> list[int]:
        """Token ids; names of special tokens are ordinary text."""
        return self.encoder.encode_ordinary(text)


class PieceTokens:
    """A sentencepiece vocabulary. Its encoder puts a space before every text."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = ((i, self.encoder.id_to_piece(i)) for i in range(self.encoder.get_piece_size()))
        self.labels = [
            bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else b"" if self.encoder.is_control(i) else p.replace("▁", " ").encode()
            for i, p in pieces
        ]

    def encode_plain(self, text: str) -> list[int]:
        return self.encoder.encode(text)


@lru_cache(maxsize=2)
def byte_tokens(tokenizer_json: bytes) -> ByteTokens:
    return ByteTokens(tokenizer_json)


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> PieceTokens:
    return PieceTokens(model)


def lengths(labels: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, labels), np.int64, len(labels))


def read_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A vocabulary file's content. The folder is that of the environment variable ``TOKENIZER_DIR`` by default."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
