"""Byte-level BPE token ids from a tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

# How byte-level BPE vocabularies split text before merging. They also cut the last character off a run of white space
# that something follows. Texts are cut there beforehand: a pattern that looks ahead takes almost twice as long.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
TWO_SPACES = re.compile(r"\s\s")  # a wider class, but found faster


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 characters stand for themselves, the rest follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer JSON, with its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = byte_of_symbol()
    ranks = {bytes(map(to_byte.__getitem__, piece)): i
             for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def _cut_at_spaces(text: str) -> Iterator[str]:
    """The parts of a text, each but the first starting with the last white space before a word."""
    start = 0
    for run in SPACES.finditer(text) if TWO_SPACES.search(text) else ():
        if run.end() < len(text):
            yield text[start:run.end() - 1]
            start = run.end() - 1
    yield text[start:]


def encode_plain(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text as little-endian 32-bit integers, with strings of special tokens taken as any other text."""
    parts = [encoding.encode_to_numpy(part, disallowed_special=()) for part in _cut_at_spaces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def encode(encoding: tiktoken.Encoding, text: str, end_id: int | None = None) -> np.ndarray:
    """The same, with an end id if given. The string of a special token inside the text becomes that token."""
    special = [token for token in encoding.special_tokens_set if token in text]
    if special:
        longest_first = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        parts = re.split(f"({longest_first})", text)  # every second part is a special token
        ids = [[encoding.encode_single_token(part)] if i % 2 else encode_plain(encoding, part) for i, part in enumerate(parts)]
    else:
        ids = [encode_plain(encoding, text)]
    if end_id is not None:
        ids.append([end_id])
    return np.concatenate(ids, dtype="<u4", casting="unsafe")
