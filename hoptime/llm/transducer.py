"""Streaming BPE: tokens leave as soon as no later text can change them.

The merge list itself fixes how far ahead one must look. The encoder keeps
that many symbols and no more, however long a word grows; the decoder turns
tokens back into text byte by byte.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.llm.tokens import byte_of_symbol

CODES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary()),
                   ("decoded", pa.string())])
CODES_SQL = "doc_id long, n_tokens long, token_ids binary, decoded string"

# Scripts whose letters, digits and cases have long been settled in Unicode, without code points that had no
# character yet in Python's tables. Texts with any other character are split by the tokenizer's own rules, as
# Unicode versions may differ on it.
SCRIPTS = [(0, 0x1C7F), (0x1E00, 0x2BFF), (0x3000, 0x9FEF), (0xAC00, 0xD7A3), (0xF900, 0xFFFD), (0x1F300, 0x1F64F)]
SETTLED = re.compile("[" + "".join(re.escape(chr(c)) for first, last in SCRIPTS for c in range(first, last + 1)
                                   if unicodedata.category(chr(c)) != "Cn") + "]*")


class Merges:
    """A merge list, and how many symbols ahead its decisions depend on."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: piece for piece, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        byte = {b: c for c, b in byte_of_symbol().items()}
        self.inner = [self.ids[byte[b]] for b in range(256)]
        self.last = [self.ids[byte[b] + self.end] for b in range(256)]
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        rules = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            joined = self.ids[left + right]
            self.pairs[self.ids[left], self.ids[right]] = (rank, joined)
            rules.append((self.ids[left], self.ids[right], joined))
        self.lookahead, self.longest = self._reach(rules)

    def _reach(self, rules: list[tuple[int, int, int]]) -> tuple[int, int]:
        """The lookahead that suffices for any text, and the longest token, in symbols.

        Run the merges on two texts that agree up to some place. The first
        merge that tells them apart before that place joins ``u v`` across it,
        so the texts now differ from the start of ``v`` on. For a later merge
        ``u' v'`` to move the difference further to the left, ``v'`` must
        contain the token ``u``. The longest such chain of merges, in merge
        order, bounds how far the end of a text can reach back.
        """
        inside: dict[int, list[tuple[int, int]]] = {}  # token: its parts, with where they end in it
        length: dict[int, int] = {}
        for i in {*self.inner, *self.last}:
            inside[i], length[i] = [(i, 1)], 1
        reach: dict[int, int] = {}
        for left, right, joined in rules:
            far = max(length[right], max((reach[part] + end for part, end in inside[right] if part in reach), default=0))
            reach[left] = max(reach.get(left, 0), far)
            length[joined] = length[left] + length[right]
            inside[joined] = (inside[left] + [(part, end + length[left]) for part, end in inside[right]]
                              + [(joined, length[joined])])
        return max(reach.values(), default=0) + 1, max(length.values())

    def length(self, token: int) -> int:
        piece = self.pieces[token]
        return len(piece) - (len(self.end) if self.end and piece.endswith(self.end) else 0)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges in order, each from left to right."""
        pairs = self.pairs
        if len(symbols) <= 24:
            while True:
                best, at = None, -1
                for i in range(len(symbols) - 1):
                    found = pairs.get((symbols[i], symbols[i + 1]))
                    if found and (best is None or found < best):
                        best, at = found, i
                if best is None:
                    return symbols
                symbols[at:at + 2] = [best[1]]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue = [(*found, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (found := pairs.get((a, b)))]
        heapq.heapify(queue)
        while queue:
            _, joined, i, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = joined, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < len(symbols) and (found := pairs.get((symbols[x], symbols[after[x]]))):
                    heapq.heappush(queue, (*found, x, symbols[x], symbols[after[x]]))
        return [s for s in symbols if s >= 0]


class Encoder:
    """Turns the words of texts into token ids, keeping constant memory."""

    def __init__(self, merges: Merges, remembered: int = 200_000):
        self.merges, self.remembered = merges, remembered
        self.known: dict[str, bytes] = {}
        self.window = 2 * (merges.lookahead + merges.longest)

    def word(self, data: bytes) -> Iterator[int]:
        """Ids of one word; those that the rest of the word cannot change leave first."""
        m, held, at = self.merges, [], 0
        while len(held) + len(data) - at > self.window:
            take = self.window - len(held)
            held += [m.inner[b] for b in data[at:at + take]]
            at += take
            end = 0
            for token in m.merge(held.copy()):
                if end + m.length(token) > self.window - m.lookahead:
                    break
                end += m.length(token)
                yield token
            held = held[end:]
        held += [m.inner[b] for b in data[at:-1]] + [m.last[data[-1]]]
        yield from m.merge(held)

    def encode(self, words: Iterable[str]) -> bytes:
        """Ids of words as little-endian 32-bit integers; common words are remembered."""
        if len(self.known) > self.remembered:
            self.known.clear()
        known, words = self.known, list(words)
        out = list(map(known.get, words))
        for i, ids in enumerate(out):
            if ids is None:
                word = words[i]
                if (ids := known.get(word)) is None:
                    ids = array("I", self.word(word.encode())).tobytes()
                    if len(word) < 64:
                        known[word] = ids
                out[i] = ids
        return b"".join(out)


class Decoder:
    """Turns token ids into text with an incremental byte-to-text state machine."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        special = {t["content"] for t in spec["added_tokens"]}
        as_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        # without a decoder, the file asks for the pieces as they are, divided by spaces
        self.between = b"" if as_bytes else b" "
        byte = byte_of_symbol()
        self.pieces = {i: bytes(map(byte.__getitem__, p)) if as_bytes and p not in special else p.encode()
                       for p, i in vocab.items()}

    def decode(self, ids: bytes, step: int = 4096) -> str:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        tokens, out = memoryview(ids).cast("I"), []
        for at in range(0, len(tokens), step):
            data = self.between.join(map(self.pieces.__getitem__, tokens[at:at + step]))
            out.append(state.decode(self.between + data if at else data))
        return "".join(out) + state.decode(b"", True)


class WordSplitter:
    """Normalises a text and cuts it into words and special tokens as the tokenizer file says."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        self.special = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) + ")")
        self.exact = Tokenizer.from_file(path)
        self.byte = byte_of_symbol()

    def parts(self, text: str) -> list[str]:
        """Texts between special tokens at even places, special tokens at odd ones."""
        return self.special.split(text) if "<|" in text else [text]

    def words(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            # lower case goes character by character: no special final sigma
            return self.split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        exact = self.exact.normalizer.normalize_str(text)
        return [bytes(map(self.byte.__getitem__, word)).decode()
                for word, _ in self.exact.pre_tokenizer.pre_tokenize_str(exact)]


@functools.cache
def _tools(path: str) -> tuple[WordSplitter, Encoder, Decoder]:
    return WordSplitter(path), Encoder(Merges(path)), Decoder(path)


def encode_text(path: str, text: str) -> bytes:
    """Token ids of one text as little-endian 32-bit integers."""
    splitter, encoder, _ = _tools(path)
    out = []
    for i, part in enumerate(splitter.parts(text)):
        if i % 2:
            out.append(array("I", [encoder.merges.special[part]]).tobytes())
        elif part:
            out.append(encoder.encode(splitter.words(part)))
    return b"".join(out)


def encode_and_decode(df: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a word-end BPE tokenizer file and decode the ids again.

    Returns the id, the number of tokens, the token ids as little-endian 32-bit
    integers, and the text they decode to. A null text counts as empty and has
    no tokens; repeated rows are encoded each; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, decoder = _tools(tokenizer)
        out = RowBuffer(CODES)
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), texts_of(batch["text"])):
                ids = encode_text(tokenizer, text)
                yield from out.add((doc_id, len(ids) // 4, ids, decoder.decode(ids)), 64 + 2 * len(ids))
        yield from out.flush()

    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, CODES_SQL)
