"""Token ids of texts by a public byte-level vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import tiktoken

#: How byte-level vocabularies cut a text before merging bytes within each part.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level ``tokenizer.json`` without its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    # Such files write a byte that does not print as the next character from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {**{chr(b): b for b in plain}, **{chr(256 + k): b for k, b in enumerate(others)}}
    return {bytes(byte_of[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in special}


def load_special(path: str) -> dict[str, int]:
    """Names and ids of the special tokens of a ``tokenizer.json``."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def encoder(ranks: dict[bytes, int], special: dict[str, int] | None = None) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids.

    The names of the tokens in ``special`` become their ids; all others are ordinary text.
    """
    encoding = tiktoken.Encoding("byte_level", pat_str=PARTS, mergeable_ranks=ranks,
                                 special_tokens=special or {})

    def ids(text: str) -> np.ndarray:
        return np.array(encoding.encode(text, allowed_special="all", disallowed_special=()), "<u4")

    return ids


def slices(batches: Iterator, rows: int) -> Iterator:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
