"""Byte-level BPE token ids from a ``tokenizers`` JSON file.

The file's own library spends most of its time on per-token bookkeeping; the
same vocabulary runs several times faster as ranks in ``tiktoken`` and gives
the same ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

import numpy as np
import tiktoken

#: Splits text before merging: contractions, then words, numbers and symbols with the space before them, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

DEFAULT_FILE = "byte_bpe_50k.json"
DEFAULT_PIECES = "piece_bpe_32k.model"


def default_tokenizer() -> str:
    """The standard vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def default_piece_model() -> str:
    """The standard SentencePiece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file, by the usual rule:

    printable Latin-1 bytes stand for themselves, the others follow from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


#: Encoders of this Python process by the vocabulary's digest, so that later tasks find them built.
_ENCODERS: dict[str, tiktoken.Encoding] = {}


@dataclass(frozen=True)
class Vocabulary:
    """Ranks and special tokens; picklable, so that tasks need no file."""

    digest: str
    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            data = file.read()
        content = json.loads(data)
        model, letters = content["model"], _byte_letters()
        if model["type"] != "BPE" or content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
        return cls(hashlib.sha256(data).hexdigest(), ranks, special)

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids (uint32) of the whole text; names of special tokens in it become those tokens."""
        if not text:
            return np.empty(0, np.uint32)
        if self.digest not in _ENCODERS:
            _ENCODERS[self.digest] = tiktoken.Encoding(
                "corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        return _ENCODERS[self.digest].encode_to_numpy(text, allowed_special="all")

    def byte_lengths(self) -> np.ndarray:
        """How many bytes of text each token id covers."""
        lengths = np.zeros(max([-1, *self.ranks.values(), *self.special.values()]) + 1, np.int64)
        for token, i in self.ranks.items():
            lengths[i] = len(token)
        for name, i in self.special.items():
            lengths[i] = len(name.encode())
        return lengths
