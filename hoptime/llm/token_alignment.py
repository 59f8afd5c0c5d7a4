"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where they cut at the same place, a group
of tokens ends; two tokens are linked if they share bytes. Texts are encoded
once and their ids stored, two bytes each. The first pass over these finds the
linked id pairs and counts them task by task. The distinct pairs get a minimal
perfect hash, so counts are plain vectors without keys, which are summed as a
tree. The second pass aligns the documents again and looks the counts up; the
pairs stored beside the vector are compared, so a pair is never taken for
another.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.llm.perfect_hash import PerfectHash
from hoptime.llm.rolling import mix
from hoptime.llm.row_keys import with_row_keys
from hoptime.llm.tokens import encode_plain, load_encoding
from hoptime.session import new_run_dir

CHUNK_BYTES = 1 << 20  # text that is aligned in one go
HELD_PAIRS = 1 << 20  # distinct pairs that a task counts before it hands them on
B_BITS = np.uint64(32)
ENCODED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])
ALIGNED = pa.schema([*((c, pa.int64()) for c in (
    "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups", pa.string())])


@functools.cache
def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary."""
    encoding = load_encoding(path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


@functools.cache
def piece_tokens(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentencepiece model and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]


@functools.cache
def _sizes(tokens_of: Callable, path: str) -> np.ndarray:
    tokens = tokens_of(path)
    return np.array([len(t) for t in (tokens[1] if isinstance(tokens, tuple) else tokens)], dtype=np.int64)


@functools.cache
def _written(a_size: int, b_size: int) -> list[str]:
    """Ids as text: of A within and at the end of a group, then the same of B."""
    return [f"{i}{mark}" for size, marks in ((a_size, ",|"), (b_size, ",;")) for i in range(size) for mark in marks]


def _unsigned(size: int) -> str:
    """The smallest type that holds all ids of a vocabulary."""
    return "<u2" if size <= 1 << 16 else "<u4"


def encode_both(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Ids of every text by both tokenizers as packed arrays, empty unless both keep its bytes."""
    types = [_unsigned(len(byte_level_tokens(a_file))), _unsigned(len(piece_tokens(b_file)[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(ENCODED)
        encoding, (model, b_bytes) = load_encoding(a_file), piece_tokens(b_file)
        for rows, texts in _chunks(batches):
            for row, text, pieces in zip(rows, texts, model.encode(texts, num_threads=1)):
                ids, raw = np.zeros(0), b" " + text.encode()
                if text and b"".join(map(b_bytes.__getitem__, pieces)) == raw:  # byte-level ids keep all bytes
                    ids = encode_plain(encoding, " " + text)
                else:
                    pieces = []
                a, b = ids.astype(types[0]).tobytes(), np.array(pieces, dtype=types[1]).tobytes()
                yield from out.add((*row, a, b), len(a) + len(b) + 80)
        yield from out.flush()

    return docs.mapInArrow(run, "row long, doc_id long, a binary, b binary")


@dataclass
class Alignment:
    """The tokens of several texts, one after the other, and where they meet."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray  # tokens of each text
    n_b: np.ndarray
    a_ends: np.ndarray  # where each token ends among all bytes
    b_ends: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, encoded: pa.RecordBatch, a_file: str, b_file: str) -> "Alignment":
        ids, counts, ends = [], [], []
        for column, tokens_of, path in (("a", byte_level_tokens, a_file), ("b", piece_tokens, b_file)):
            sizes = _sizes(tokens_of, path)
            kind = np.dtype(_unsigned(len(sizes)))
            packed = encoded[column].to_pylist()
            ids.append(np.frombuffer(b"".join(packed), kind))
            counts.append(np.array([len(x) // kind.itemsize for x in packed]))
            ends.append(np.cumsum(sizes[ids[-1]]))
        text_ends = np.concatenate([[0], ends[0]])[np.cumsum(counts[0])]
        return cls(*ids, *counts, *ends, text_ends)

    @functools.cached_property
    def _cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, whether a token of A and of B ends before it."""
        cuts = np.zeros((2, int(self.text_ends[-1]) + 1 if len(self.text_ends) else 1), dtype=bool)
        cuts[0, self.a_ends] = cuts[1, self.b_ends] = True
        return cuts[0], cuts[1]

    @functools.cached_property
    def meets(self) -> np.ndarray:
        """Where tokens of both end."""
        return np.flatnonzero(self._cuts[0] & self._cuts[1])

    @functools.cached_property
    def link_ends(self) -> np.ndarray:
        """Where the shared bytes of each link end: wherever a token of either does."""
        return np.flatnonzero(self._cuts[0] | self._cuts[1])

    def pairs(self) -> np.ndarray:
        """The id pair of every link, A's id in the upper half."""
        a = self.a[np.searchsorted(self.a_ends, self.link_ends)].astype(np.uint64)
        return a << B_BITS | self.b[np.searchsorted(self.b_ends, self.link_ends)]

    def per_text(self, ends: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How many of the places lie in each text, or the sum of their weights."""
        upto = np.searchsorted(ends, self.text_ends, side="right")
        sums = np.concatenate([[0], np.cumsum(np.ones(len(ends), np.int64) if weights is None else weights)])
        return np.diff(sums[upto], prepend=0)

    def groups(self, a_size: int, b_size: int) -> Iterator[str]:
        """For each text its groups, such as ``1,2|7;3|8,9``."""
        of_a, of_b = np.searchsorted(self.meets, self.a_ends), np.searchsorted(self.meets, self.b_ends)
        codes = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        codes[np.arange(len(of_a)) + np.searchsorted(of_b, of_a)] = (
            2 * self.a.astype(np.int64) + self._cuts[1][self.a_ends])
        codes[np.arange(len(of_b)) + np.searchsorted(of_a, of_b, side="right")] = (
            2 * (a_size + self.b.astype(np.int64)) + self._cuts[0][self.b_ends])
        written, start = _written(a_size, b_size), 0
        for end in np.cumsum(self.n_a + self.n_b).tolist():
            yield "".join(map(written.__getitem__, codes[start:end].tolist()))[:-1]
            start = end


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[str]]]:
    """Row keys with ids, and texts, about as many as ``CHUNK_BYTES`` hold."""
    rows, texts, size = [], [], 0
    for batch in batches:
        for *row, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), texts_of(batch["text"])):
            rows.append(row)
            texts.append(text)
            size += len(text) + 100
            if size > CHUNK_BYTES:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encoded texts, as many at once as ``CHUNK_BYTES`` of ids hold, one at least."""
    for batch in batches:
        size = np.cumsum([len(x) for x in batch["a"].to_pylist()]) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def linked_pairs(encoded: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``pair`` and ``n``: how often two ids are linked, summed within each task."""

    def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)

    def hand_on(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, n = add_up(parts)
        for at in range(0, len(pairs), 1 << 16):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[at:at + (1 << 16)].astype(np.int64)) for x in (pairs, n)], names=["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in _slices(batches):
            parts.append(np.unique(Alignment.of(part, a_file, b_file).pairs(), return_counts=True))
            held += len(parts[-1][0])
            if held > 2 * HELD_PAIRS:
                parts = [add_up(parts)]
                held = len(parts[0][0])
                if held > HELD_PAIRS:
                    yield from hand_on(parts)
                    parts, held = [], 0
        if parts:
            yield from hand_on(parts)

    return encoded.mapInArrow(count, "pair long, n long")


@dataclass
class PairCounts:
    """Counts of id pairs, in the order of their perfect hash."""

    hash: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for pairs that are not held."""
        if not len(self.pairs):
            return np.zeros(len(pairs), dtype=np.int64)
        at = self.hash.numbers(pairs)
        return np.where((at >= 0) & (self.pairs[at] == pairs), self.counts[at], 0)


def tree_sum(vectors: DataFrame, fan: int = 16) -> DataFrame:
    """Add vectors (``branch``, ``sums``) up, ``fan`` at a time, until one is left."""

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), "<i8") for v in rows["sums"])
        return pa.table({"branch": rows["branch"].slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})

    branches = vectors.rdd.getNumPartitions()
    while branches > 1:
        vectors = (vectors.withColumn("branch", F.floor(F.col("branch") / fan).cast("int"))
                   .groupBy("branch").applyInArrow(add, "branch int, sums binary"))
        branches = -(-branches // fan)
    return vectors


def count_vector(found: DataFrame, pairs: np.ndarray) -> PairCounts:
    """Sum the counts of the given distinct pairs over all tasks."""
    numbered, size = PerfectHash(pairs), len(pairs)
    in_order = np.empty_like(pairs)
    in_order[numbered.numbers(pairs)] = pairs
    shared = found.sparkSession.sparkContext.broadcast(numbered)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, dtype="<i8")
        for batch in batches:
            np.add.at(sums, shared.value.numbers(batch["pair"].to_numpy().astype(np.uint64)), batch["n"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([sums.tobytes()], pa.binary())], names=["branch", "sums"])

    total = tree_sum(found.mapInArrow(fill, "branch int, sums binary")).first()
    return PairCounts(numbered, in_order, np.frombuffer(total["sums"], "<i8"))


def align_tokenizers(df: DataFrame, a_file: str, b_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                     most_pairs: int = 4_000_000) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) in every text.

    A reads each text with a space in front, as B adds one itself; strings of
    special tokens are plain text. Per row: tokens of each (``n_a``, ``n_b``),
    groups, links, links whose id pair is the most frequent in the corpus for
    its B id (``n_best``, ties included), the sum over links of their pair's
    corpus-wide count, and the groups as text.

    Texts that are null, empty, or that one tokenizer changes have no tokens:
    zeros and an empty text. Rows with equal or null ids are kept apart; an
    empty table gives no rows; other columns are left out.

    Pairs are hashed and counted ``most_pairs`` at a time, which bounds what is
    broadcast (16 bytes a pair). Two vocabularies of usual size share fewer; if
    there are more, the second pass is repeated for each part of the pairs.
    """
    spark = df.sparkSession
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = with_row_keys(docs, "doc_id", "row").select("row", "doc_id", "text")
    path = new_run_dir(spark, "token-alignment")
    encode_both(docs, a_file, b_file).write.parquet(f"{path}/ids")
    encoded = spark.read.parquet(f"{path}/ids")
    linked_pairs(encoded, a_file, b_file).write.parquet(f"{path}/pairs")
    found = spark.read.parquet(f"{path}/pairs")
    distinct = found.select("pair").distinct()
    parts = max(1, -(-distinct.count() // most_pairs))
    part = F.pmod(F.xxhash64("pair"), F.lit(parts))
    a_size, b_size = len(byte_level_tokens(a_file)), len(piece_tokens(b_file)[1])
    best, held = np.zeros(b_size, dtype=np.int64), []
    for i in range(parts):
        pairs = distinct.where(part == i).toArrow()["pair"].to_numpy().astype(np.uint64)
        counts = count_vector(found.where(part == i), pairs)
        np.maximum.at(best, (counts.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), counts.counts)
        held.append(spark.sparkContext.broadcast(counts))

    def look_up(counts: Broadcast, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = RowBuffer(ALIGNED)
            for part in _slices(batches):
                found = Alignment.of(part, a_file, b_file)
                pairs, at = np.unique(found.pairs(), return_inverse=True)
                n = counts.value.of(pairs)
                top = (n > 0) & (n == best[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)])
                columns = [found.n_a, found.n_b, found.per_text(found.meets), found.per_text(found.link_ends),
                           found.per_text(found.link_ends, top[at].astype(np.int64)),
                           found.per_text(found.link_ends, n[at])]
                groups = found.groups(a_size, b_size) if first else [""] * len(part)
                ids = part["row"].to_pylist(), part["doc_id"].to_pylist()
                for row in zip(*ids, *(c.tolist() for c in columns), groups):
                    yield from out.add(row, len(row[-1]) + 80)
            yield from out.flush()
        return run

    fields = ", ".join(f"{f.name} {'string' if f.name == 'groups' else 'long'}" for f in ALIGNED)
    aligned = [encoded.mapInArrow(look_up(counts, i == 0), fields) for i, counts in enumerate(held)]
    if parts > 1:
        same = [F.max(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "groups")]
        aligned = [functools.reduce(DataFrame.union, aligned).groupBy("row", "doc_id").agg(
            *same, *[F.sum(c).alias(c) for c in ("n_best", "count_sum")])]
    return aligned[0].select(ALIGNED.names[1:])
