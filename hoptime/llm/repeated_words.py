"""Remove word sequences that occur earlier in the corpus, found by doubling their length.

A window of ``words`` words can only occur twice if every shorter window inside
it does. So a short window, chosen by its content, stands for each long one:
where it occurs once in the corpus, the long window is settled. What repeats
is looked at again with windows of twice the length, over only those passages
that are still open, until the windows have their full length and none is open.

Exact copies of a text are recognised first, so that large groups of them do
not take part: all but the first repeat whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.llm.rolling import POWERS, Substrings, mix, word_bounds
from hoptime.llm.row_keys import with_row_keys
from hoptime.session import new_run_dir

CHUNK_BYTES = 1 << 20  # text that is hashed in one go
SHORTEST = 5  # words of the first windows, at least
PASSAGE = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("text", pa.string())])
CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


class Words:
    """The words of several texts, one after the other."""

    def __init__(self, texts: list[str]):
        raw = [text.encode() for text in texts]
        self.data = np.frombuffer(b"\n".join(raw), np.uint8)
        self.starts, self.ends = word_bounds(self.data)
        text_ends = np.cumsum([len(r) + 1 for r in raw])
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])  # word where each text begins
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from every word on; the last ones have none."""
        words = Substrings(self.data).hash(self.starts, self.ends)
        up, down = POWERS.upto(len(words) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * up[:len(words)], dtype=np.uint64)])
        n = max(0, len(words) - length + 1)
        return mix((sums[length:length + n] - sums[:n]) * down[:n], 7)

    def whole(self, length: int) -> np.ndarray:
        """Words from which ``length`` words belong to the same text."""
        n = max(0, len(self.text) - length + 1)
        return np.flatnonzero(self.text[:n] == self.text[length - 1:length - 1 + n])


def representatives(hashes: np.ndarray, among: int) -> np.ndarray:
    """For each place, where the smallest of the next ``among`` hashes is, the first if equal."""
    least, best, span = hashes, np.arange(len(hashes)), 1
    while span < among:
        step = min(span, among - span)
        best = np.where(least[step:] < least[:-step], best[step:], best[:-step])
        least = np.minimum(least[step:], least[:-step])
        span += step
    return best


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[str]]]:
    """The other columns of each row, and texts, about as many as ``CHUNK_BYTES`` hold."""
    rows, texts, size = [], [], 0
    for batch in batches:
        others = [batch[c].to_pylist() for c in batch.schema.names if c != "text"]
        for *row, text in zip(*others, texts_of(batch["text"])):
            rows.append(row)
            texts.append(text)
            size += len(text) + 100
            if size > CHUNK_BYTES:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def standing_windows(length: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of ``length`` words that stand for all those of ``words`` words: hash, passage and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _chunks(batches):
            found = Words(texts)
            hashes, whole = found.windows(length), found.whole(words)
            places = np.unique(representatives(hashes, words - length + 1)[whole]) if len(whole) else whole
            of = found.text[places]
            row, at = (np.array(c, dtype=np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[places].astype(np.int64)), pa.array(row[of]), pa.array(at[of].astype(np.int32)),
                 pa.array((places - found.first[of]).astype(np.int32))], names=["hash", "row", "at", "place"])
    return run


def open_passages(length: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut out the passages whose windows are still open, as their standing windows (``places``) repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(PASSAGE)
        for rows, texts in _chunks(batches):
            found = Words(texts)
            whole = found.whole(words)
            repeats = np.zeros(len(found.starts) + 1, dtype=bool)
            repeats[np.concatenate([np.array(r[2], dtype=np.int64) + first for r, first in zip(rows, found.first)])] = True
            is_open = whole[repeats[representatives(found.windows(length), words - length + 1)[whole]]]
            if not len(is_open):
                continue
            # windows that follow each other at once, in the same text, share a passage
            new = np.flatnonzero(np.concatenate([[True], (np.diff(is_open) > 1) | (np.diff(found.text[is_open]) > 0)]))
            for first, last in zip(is_open[new].tolist(), is_open[np.append(new[1:], len(is_open)) - 1].tolist()):
                row, at, _ = rows[found.text[first]]
                text = found.data[found.starts[first]:found.ends[last + words - 1]].tobytes().decode()
                yield from out.add((row, at + first - int(found.first[found.text[first]]), text), len(text) + 40)
        yield from out.flush()
    return run


def full_windows(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every open window of full length: hash, row and first word in the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _chunks(batches):
            found = Words(texts)
            whole = found.whole(words)
            row, at = (np.array(c, dtype=np.int64)[found.text[whole]] for c in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.windows(words)[whole].astype(np.int64)), pa.array(row),
                 pa.array((at + whole - found.first[found.text[whole]]).astype(np.int32))], names=["hash", "row", "start"])
    return run


def without_windows(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words of the windows that begin at ``starts``, or of all windows of a copy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(CUT)
        for rows, texts in _chunks(batches):
            found = Words(texts)
            depth = np.zeros(len(found.starts) + words + 1, dtype=np.int64)
            for (_, starts, is_copy), first, end in zip(rows, found.first.tolist(), found.first[1:].tolist()):
                if is_copy:
                    starts = range(end - first - words + 1)
                if starts:
                    at = np.asarray(starts, dtype=np.int64) + first
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + words, -1)
            stays = np.cumsum(depth)[:len(found.starts)] == 0
            # a kept word takes the white space after it along, which is written as one space
            size = np.where(stays, found.ends - found.starts, 0)
            edge = np.zeros(len(found.data) + 2, dtype=np.int8)
            edge[found.starts[stays]] += 1
            edge[found.ends[stays] + 1] -= 1
            data = np.append(found.data, np.uint8(32))
            data[found.ends] = 32
            joined = data[np.cumsum(edge)[:len(data)] > 0].tobytes()
            upto = np.concatenate([[0], np.cumsum(size + stays)])[found.first].tolist()
            n_stay = np.diff(np.concatenate([[0], np.cumsum(stays)])[found.first]).tolist()
            for (doc_id, *_), n, left, a, b in zip(rows, np.diff(found.first).tolist(), n_stay, upto, upto[1:]):
                yield from out.add((doc_id, n, n - left, joined[a:max(a, b - 1)].decode()), b - a + 40)
        yield from out.flush()
    return run


def cut_repeated_words(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``words`` words that also starts earlier.

    Earlier means in a document with a smaller id, or in the same one before.
    Windows are judged on the texts as given. Words are divided by ASCII white
    space and compared as they are. Returns the number of words and of removed
    words, and the words that stay, joined by single spaces (``kept``).

    A null text has no words. Rows without an id come after all others, and
    rows with equal ids after each other. An empty table gives no rows; other
    columns are left out.
    """
    spark = df.sparkSession
    docs = with_row_keys(df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")),
                         "doc_id", "row")
    digest = docs.select("row", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), F.col("text")).alias("b"))
    first = digest.groupBy("a", "b").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digest.join(first, ["a", "b"]).where("row > first").select(F.col("row").alias("copy"))

    lengths, path = [words], new_run_dir(spark, "passages")
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    passages = docs.select("row", F.lit(0).alias("at"), "text")
    for length in lengths[:-1]:
        standing = passages.mapInArrow(standing_windows(length, words), "hash long, row long, at int, place int")
        repeated = standing.groupBy("hash").count().where("count > 1").select("hash")
        places = (standing.join(repeated, "hash", "left_semi").groupBy("row", "at")
                  .agg(F.collect_list("place").alias("places")))
        if length == lengths[0]:  # later passages hold no copies any more
            places = places.join(copies, places["row"] == copies["copy"], "left_anti")
        still_open = places.join(passages, ["row", "at"]).select("row", "at", "places", "text")
        still_open.mapInArrow(open_passages(length, words), "row long, at int, text string").write.parquet(f"{path}/{length}")
        passages = spark.read.parquet(f"{path}/{length}")

    windows = passages.mapInArrow(full_windows(words), "hash long, row long, start int")
    place = F.struct("row", "start")
    earliest = windows.groupBy("hash").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    repeats = (windows.join(earliest.select("hash", "earliest"), "hash").where(place > F.col("earliest"))
               .groupBy("row").agg(F.collect_list("start").alias("starts")))
    marked = (docs.join(repeats, "row", "left").join(copies, F.col("row") == F.col("copy"), "left")
              .select("doc_id", "starts", F.col("copy").isNotNull().alias("is_copy"), "text"))
    return marked.mapInArrow(without_windows(words), "doc_id long, n_words long, n_removed long, kept string")
