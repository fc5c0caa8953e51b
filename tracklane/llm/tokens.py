"""Token ids of whole texts.

The vocabulary is a ``tokenizers`` file.  Texts go through a lighter encoder of
the same vocabulary, which gives the same ids in a third of the time; only
texts that spell out a special token need the full tokenizer.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.json"
# how the byte-level tokenizer splits a text into words
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones stand for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@lru_cache(maxsize=2)
def _pieces(path: str) -> list[bytes]:
    """The bytes that each id stands for; special tokens stand for their names."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    code = _printable_bytes()
    found = {i: bytes(code[c] for c in token) for token, i in content["model"]["vocab"].items() if all(c in code for c in token)}
    found |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def texts_of(path: str, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The texts whose ids stand in a row; ``lengths`` are their numbers of ids."""
    pieces = [_pieces(path)[i] for i in ids.tolist()]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(lengths))]
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(starts), pa.py_buffer(b"".join(pieces)))


class Encoder:
    """Encodes texts as little-endian 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [t["content"] for t in content["added_tokens"]]
        code, vocabulary = _printable_bytes(), content["model"]["vocab"].items()
        ranks = {bytes(code[c] for c in token): i for token, i in vocabulary if token not in self.special}
        self.plain = tiktoken.Encoding("plain", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text; a missing text has none."""
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif any(t in text for t in self.special):
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
            else:
                out.append(self.plain.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes())
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder, kept from one task to the next."""
    return Encoder(path)
