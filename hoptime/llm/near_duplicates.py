"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a document arrives in random registers at the times of a
Poisson process whose rate is the shingle's weight. The first arrival in each
register makes the signature; a shingle whose next arrival comes after the
last register's first one can stop. Two signatures agree in a register with
the probability Jaccard similarity of the documents. Links are defined on plain
sets of shingles, so repetition adds at most a quarter to a weight: a line that
only one of two near copies repeats does not keep them apart.

Signatures are cut into bands. Documents that share a band are not compared
in all pairs: each is first compared with the band's most central member and
with a random one, on the whole texts, and links that hold are joined to groups.
Members that this leaves outside the central one's group are then held against
all others by a small sketch of their shingles; pairs that look alike are
compared too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.llm.rolling import Substrings, counted, mix, word_bounds
from hoptime.session import scratch_root

PIECE = 512  # members of a band on each side of a comparison of signatures

SIGNED = pa.schema([("id", pa.int64()), ("copy_of", pa.binary()), ("bands", pa.list_(pa.int64())),
                    ("sketch", pa.binary())])
PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
SIMILAR = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("similarity", pa.float64())])


def shingles(text: str, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` words, lower case; shorter texts are one run."""
    data = np.frombuffer(b" ".join(text.lower().encode().split()), dtype=np.uint8)
    starts, ends = word_bounds(data)
    size = min(words, len(starts))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    return Substrings(data).hash(starts[:len(starts) - size + 1], ends[size - 1:])


def damped(counts: np.ndarray) -> np.ndarray:
    """Weights from 1 to 1.25 that grow with the counts."""
    return 1.25 - 0.25 / counts


def signature(items: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash: the item that arrives first in every register."""
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, dtype=np.uint64)
    if not len(items):
        return winner
    time, drawn = np.zeros(len(items)), 0
    while len(items):
        # several arrivals at once while few items have to fill all registers
        steps = max(1, min(64, 6 * registers // len(items)))
        numbers = np.stack([mix(items, drawn + i) for i in range(steps)], axis=1)
        drawn += steps
        wait = -np.log(((numbers >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights[:, None]
        arrival = np.cumsum(wait, axis=1) + time[:, None]
        register = (mix(numbers, 77) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register.ravel(), arrival.ravel())
        row, step = np.nonzero(arrival == first[register])
        winner[register[row, step]] = items[row]
        time = arrival[:, -1]
        going = time < first.max()
        items, weights, time = items[going], weights[going], time[going]
    return winner


def sketch(items: np.ndarray, bins: int = 512) -> bytes:
    """A byte for the smallest of the ordered hashes in each part of their range; zero where there is none."""
    edges = np.arange(bins + 1, dtype=np.float64) * (2.0 ** 64 / bins)
    at = np.searchsorted(items.astype(np.float64), edges)
    out = np.zeros(bins, dtype=np.uint8)
    filled = at[:-1] < at[1:]
    out[filled] = items[at[:-1][filled]] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def look_alike(one: np.ndarray, many: np.ndarray, least: float) -> np.ndarray:
    """Which of many sketches may belong to a text of ``least`` similarity.

    Allows four standard errors of a sample without replacement: a sketch holds
    nearly all shingles of a short text, and few of a long one.
    """
    bins, used = len(one), ((one > 0) | (many > 0)).sum(axis=1)
    shingles_in_both = -bins * np.log(np.maximum(1 - used / bins, 1e-9))
    left_out = 1 - used / np.maximum(shingles_in_both, 1)
    error = np.sqrt(used * least * (1 - least) * np.clip(left_out, 0, 1))
    return ((one == many) & (one > 0)).sum(axis=1) >= used * least - 4 * error - 1


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two ordered sets."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is connected with, for all ends of edges (a, b).

    Every node in turn points its neighbours to the smallest one it knows,
    first the larger ones, then the smaller ones, until nothing changes.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = (smaller.unionByName(least.select("a", F.col("least").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))


def stray_pairs(members: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs of one band and different groups that may be similar by their sketches.

    ``members``: id, band, group and how central the id is. Everyone in a band is
    held against its strays, the members outside the group of the most central
    one. Both sides are cut into pieces, so a crowded band is spread over many tasks.
    """
    bands = (members.groupBy("band")
             .agg(F.count("*").alias("crowd"), F.max_by("group", F.struct("central", -F.col("id"))).alias("main"),
                  F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("band", "crowd", "main"))
    open_members = members.join(bands, "band").withColumn("stray", F.col("group") != F.col("main"))
    strays = open_members.where("stray").groupBy("band").agg(F.count("*").alias("strays"))
    rows = (open_members.join(strays, "band").join(sketches, "id")
            .withColumn("left", F.ceil(F.col("crowd") / PIECE)).withColumn("right", F.ceil(F.col("strays") / PIECE)))
    place = lambda pieces: F.pmod(F.xxhash64("id"), F.col(pieces))
    each = lambda pieces: F.explode(F.sequence(F.lit(0).cast("long"), F.col(pieces) - 1))
    member = ["id", "group", "sketch"]
    sides = (rows.select("band", place("left").alias("x"), each("right").alias("y"), F.lit(False).alias("asks"), *member)
             .unionByName(rows.where("stray").select("band", each("left").alias("x"), place("right").alias("y"),
                                                     F.lit(True).alias("asks"), *member)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(PAIRS)
        for batch in batches:
            for piece in batch["members"]:
                rows = piece.values
                ids, groups, asks = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("id", "group", "asks"))
                marks = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
                others = ~asks
                for i in np.flatnonzero(asks):
                    near = look_alike(marks[i], marks[others], least)
                    for j in ids[others][near & (groups[others] != groups[i])].tolist():
                        yield from out.add((max(j, int(ids[i])), min(j, int(ids[i]))))
        yield from out.flush()

    return (sides.groupBy("band", "x", "y")
            .agg(F.collect_list(F.struct("asks", *member)).alias("members"))
            .select("members").mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    least: float = 0.8, bands: int = 32, rows: int = 5) -> DataFrame:
    """The group of every document, and how many copies of its text there are.

    Documents are linked when the Jaccard similarity of their runs of
    ``words`` words is at least ``least``; ``class_id`` is the smallest id of
    the group that links form. A document without links is its own group.
    Equal texts (null counts as empty) are one text and always share a group.
    Rows with equal ids count as one document each and share a group if their
    texts do; rows with a null id get a null group; an empty table gives no
    rows; other columns are not read.
    """
    scratch_root(df.sparkSession)
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(SIGNED)
        for batch in batches:
            for doc_id, key, text in zip(batch["id"].to_pylist(), batch["copy_of"].to_pylist(), texts_of(batch["text"])):
                items, counts = counted(shingles(text, words))
                first = signature(items, damped(counts), bands * rows).reshape(bands, rows)
                keys = np.zeros(bands, dtype=np.uint64)
                for column in first.T:
                    keys = mix(keys ^ column, 3)
                keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                yield from out.add((doc_id, key, keys.tolist() if len(items) else [],
                                    sketch(items)), 600 + 8 * bands)
        yield from out.flush()

    signed = (docs.select("id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("copy_of"), "text")
              .mapInArrow(sign, "id long, copy_of binary, bands array<long>, sketch binary").checkpoint())
    texts = signed.where("id is not null").groupBy("copy_of").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
    signs = signed.join(texts.select(F.col("text_id").alias("id"), "copy_of"), ["id", "copy_of"]).dropDuplicates(["id"])
    members = signs.select("id", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    crowded = members.join(crowds, "band").checkpoint()
    central = crowded.groupBy("id").agg(F.sum("crowd").alias("central"))
    shared = crowded.select("id", "band").join(central, "id").checkpoint()
    leaders = (shared.groupBy("band")
               .agg(F.max_by("id", F.struct("central", -F.col("id"))).alias("leader"),
                    F.min_by("id", F.xxhash64("id", "band")).alias("random")))
    pairs = (shared.join(leaders, "band").select("id", F.explode(F.array("leader", "random")).alias("other"))
             .where("id <> other").select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
             .distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, last, known = RowBuffer(SIMILAR), None, None
        for batch in batches:
            for a, b, x, y in zip(batch["a"].to_pylist(), batch["b"].to_pylist(),
                                  texts_of(batch["text_a"]), texts_of(batch["text_b"])):
                if b != last:
                    last, known = b, counted(shingles(y, words))[0]
                alike = similarity(counted(shingles(x, words))[0], known)
                if alike >= least:
                    yield from out.add((a, b, alike))
        yield from out.flush()

    whole = docs.join(central.select("id"), "id", "left_semi").dropDuplicates(["id"])

    def verified(pairs: DataFrame) -> DataFrame:
        return (pairs.join(whole.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(whole.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .mapInArrow(compare, "a long, b long, similarity double").checkpoint())

    groups = connected(verified(pairs))
    placed = (shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("group", F.coalesce("group", "id")))
    more = verified(stray_pairs(placed, signs.select("id", "sketch"), least))
    groups = connected(groups.select(F.col("node").alias("a"), F.col("group").alias("b"))
                       .unionByName(more.select("a", "b")))
    classes = (texts.join(groups, texts["text_id"] == groups["node"], "left")
               .select("copy_of", F.coalesce("group", "text_id").alias("class_id"), "copies"))
    return (signed.select("id", "copy_of").join(classes, "copy_of", "left")
            .select(F.col("id").alias("doc_id"), F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id"),
                    "copies"))
