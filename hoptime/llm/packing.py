"""Pack token sequences of fixed length under several limits at once.

Examples are placed by vector bin packing: every example demands tokens, one
segment and loss-bearing tokens, and the open sequence takes the example whose
demand has the largest dot product with the room it has left. When no whole
example fits any more, one is cut to fill the rest.

Each task packs the examples of its own input split, so nothing is shuffled
and a lost task repeats alone. At most one sequence per task stays short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.llm.tokens import encode, load_encoding

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("loss_tokens", pa.int64()), ("token_ids", pa.binary())])
PIECES_SQL = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "loss_tokens long, token_ids binary")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; a gap under ``smallest_cut`` tokens is left as padding."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    smallest_cut: int = 8


@dataclass
class Example:
    """The ids of one document from ``start`` to ``end``; ids from ``loss_from`` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    end: int
    loss_from: int

    def __len__(self) -> int:
        return self.end - self.start

    def loss_of(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of the next ids fit into this room."""
        return min(tokens, len(self), max(0, self.loss_from - self.start) + loss)


class Packer:
    """Packs a stream of examples, keeping a pool of them to choose from."""

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 1024):
        self.limits, self.sequence, self.pool = limits, first_sequence, pool
        self.waiting: list[Example] = []

    def add(self, example: Example) -> Iterator[tuple]:
        most = self.limits
        while (length := example.fitting(most.tokens, most.loss_tokens)) < len(example):
            if length == most.tokens:  # fills a sequence by itself
                yield self._piece(example, length, 0)
                self.sequence += 1
            else:
                self.waiting.append(replace(example, end=example.start + length))
            example = replace(example, start=example.start + length)
        self.waiting.append(example)
        if len(self.waiting) >= self.pool:
            yield from self.pack(self.pool // 2)

    def _piece(self, example: Example, length: int, offset: int) -> tuple:
        ids = example.ids[example.start:example.start + length]
        return (example.doc_id, example.start, length, len(example.ids), self.sequence, offset,
                example.loss_of(length), ids.tobytes())

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until at most ``keep`` examples wait."""
        most, items = self.limits, self.waiting
        tokens = np.array([len(x) for x in items], dtype=np.int64)
        loss = np.array([x.loss_of(len(x)) for x in items], dtype=np.int64)
        waits = np.ones(len(items), dtype=bool)
        left = len(items)
        while left > keep:
            room, places, room_loss, offset = most.tokens, most.segments, most.loss_tokens, 0
            while places and room and left:
                fits = waits & (tokens <= room) & (loss <= room_loss)
                match = (tokens * (room / most.tokens ** 2) + loss * (room_loss / most.loss_tokens ** 2)
                         + places / most.segments ** 2)
                best = int(np.argmax(np.where(fits, match, -1.0)))
                if fits[best]:
                    length = int(tokens[best])
                    waits[best] = False
                    left -= 1
                else:
                    best = int(np.argmax(np.where(waits, tokens, -1)))
                    length = items[best].fitting(room, room_loss)
                    if length < most.smallest_cut:
                        break
                x = items[best]
                yield self._piece(x, length, offset)
                used = x.loss_of(length)
                if waits[best]:
                    x.start += length
                    tokens[best] -= length
                    loss[best] -= used
                room, places, room_loss, offset = room - length, places - 1, room_loss - used, offset + length
            self.sequence += 1
        self.waiting = [x for x, w in zip(items, waits) if w]


def pack_examples(df: DataFrame, tokenizer: str, *, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text", prompt_col: str | None = None,
                  limits: Limits = Limits()) -> DataFrame:
    """Tokenize every example and pack all of them into sequences.

    An example is its prompt (if ``prompt_col`` is given; its ids bear no
    loss), its text and ``end_id``. Returns one row per piece: the document,
    where the piece starts in it and how long it is, the ids of the whole
    document, the sequence and the place in it, and the piece's ids as
    little-endian 32-bit integers. Pieces of a sequence follow each other
    without gaps.

    A null text counts as empty and still yields its end id; repeated rows are
    packed each; an empty table gives no rows; other columns are not read.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")]
    if prompt_col:
        columns.append(F.col(prompt_col).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        packer, out = Packer(limits, TaskContext.get().partitionId() << 36), RowBuffer(PIECES)
        for batch in batches:
            prompts = texts_of(batch["prompt"]) if prompt_col else iter([""] * len(batch))
            for doc_id, text, prompt in zip(batch["id"].to_pylist(), texts_of(batch["text"]), prompts):
                ids, before = encode(encoding, text, end_id), 0
                if prompt:
                    head = encode(encoding, prompt)
                    ids, before = np.concatenate([head, ids]), len(head)
                for piece in packer.add(Example(doc_id, ids, 0, len(ids), before)):
                    yield from out.add(piece, 64 + 4 * piece[2])
        for piece in packer.pack():
            yield from out.add(piece, 64 + 4 * piece[2])
        yield from out.flush()

    return df.select(*columns).mapInArrow(run, PIECES_SQL)
