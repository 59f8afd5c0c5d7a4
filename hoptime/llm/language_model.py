"""Score texts by prediction by partial matching (PPM) over byte contexts.

The model is a trie of byte contexts, from none to five bytes long, with the
bytes that follow each in the training texts. A byte is predicted from the
longest context; if it never followed that one, the model escapes to the next
shorter context, leaving out the bytes already ruled out, and from the empty
one to equal chances for what is left. Every different byte seen in a context
gives half an occurrence to its escape.

The probability of a byte depends on the five before it only, so each
distinct run of six bytes is scored once for the whole corpus. Its counts are
first summed over all blocks, spread by the whole run. Only the distinct runs
then meet by the last two bytes of their contexts, where the trie is split.
Contexts of one byte and none need only the 65,536 counts of byte pairs, which
every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.llm.blocks import finish_blocks, in_blocks
from hoptime.llm.rolling import Substrings, mix, word_bounds

CONTEXT, SPLIT = 5, 2  # the longest context, and how many of its bytes the trie is split by
START, END = 0xFE, 0xFF  # never part of UTF-8
DOC_BITS = np.uint64(16)

QUESTIONS = "block int, part int, runs binary, run_counts binary, words binary, word_counts binary"
SUMMED = "part int, contexts int, runs binary, run_counts binary"
SCORED = "part int, runs binary, run_scores binary"
ANSWERS = "block int, part int, run_scores binary, word_counts binary, all_words long, different_words long"
SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def runs_of(data: np.ndarray) -> np.ndarray:
    """All runs of five bytes and the next one, as numbers: the nearest context byte first, the next byte last."""
    padded = np.concatenate([np.full(CONTEXT, START, np.uint8), data, np.full(1, END, np.uint8)]).astype(np.uint64)
    n, out = len(data) + 1, np.zeros(len(data) + 1, dtype=np.uint64)
    for back in range(1, CONTEXT + 1):
        out = (out << np.uint64(8)) | padded[CONTEXT - back:CONTEXT - back + n]
    return (out << np.uint64(8)) | padded[CONTEXT:]


def _per_document(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs and sorted word hashes of a block, each with the number of its document in the last bits."""
    if len(texts) > 1 << int(DOC_BITS):
        raise ValueError(f"a block of {len(texts)} rows is too large to number its documents")
    runs, words = [], []
    for i, text in enumerate(texts.to_pylist()):
        data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
        runs.append((runs_of(data) << DOC_BITS) | np.uint64(i))
        starts, ends = word_bounds(data)
        found = np.append(Substrings(data).hash(starts, ends), mix(np.zeros(1, np.uint64), 99))  # and one end
        words.append((found >> DOC_BITS << DOC_BITS) | np.uint64(i))
    return np.sort(np.concatenate(runs)), np.sort(np.concatenate(words))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Where new values begin in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of their counts, and each input's place among them."""
    order = np.argsort(keys, kind="stable")
    first = _distinct(keys[order])
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    return keys[order][first], np.add.reduceat(counts[order], first), place


def count_byte_pairs(texts: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the column ``text``: 256 rows of 256 counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                data = np.frombuffer(bytes([START]) + text.encode().lower() + bytes([END]), np.uint8).astype(np.uint16)
                counts += np.bincount((data[:-1] << 8) | data[1:], minlength=1 << 16)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(counts[found])], names=["pair", "n"])

    out = np.zeros(1 << 16, dtype=np.int64)
    for pair, n in texts.select("text").mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(256, 256)


def score_runs(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each distinct run after its context.

    ``counts``: how often each run occurs in the training texts (perhaps never).
    All runs of a two-byte context have to be given together. ``pairs``: the
    counts of all byte pairs in the training texts.
    """
    near, last = (runs >> np.uint64(8 * CONTEXT)).astype(np.int64), (runs & np.uint64(0xFF)).astype(np.int64)
    total = np.zeros(len(runs))
    missing = np.ones(len(runs), dtype=bool)
    ruled_out, ruled_kinds = np.zeros(len(runs)), np.zeros(len(runs))

    def predict(count: np.ndarray, mass: np.ndarray, kinds: np.ndarray) -> None:
        """Charge bytes seen in a context, and the others for their escape from it."""
        left, new = mass - ruled_out, kinds - ruled_kinds
        hit = missing & (count > 0)
        total[hit] += np.log10((count[hit] - 0.5) / left[hit])
        missing[hit] = False
        escapes = missing & (new > 0)
        total[escapes] += np.log10(0.5 * new[escapes] / left[escapes])

    keys, seen, entry = runs, counts.astype(np.float64), np.arange(len(runs))
    for length in range(CONTEXT, SPLIT - 1, -1):
        context = keys >> np.uint64(8)
        first = _distinct(context)
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        here = of[entry]
        kinds = np.bincount(of, seen > 0)[here]
        predict(seen[entry], np.bincount(of, seen)[here], kinds)
        if length > SPLIT:
            # contexts one byte shorter: drop the farthest context byte
            shorter, seen_shorter, place = _summed((context >> np.uint64(8) << np.uint64(8)) | (keys & np.uint64(0xFF)), seen)
            after = seen_shorter[place]
        else:
            after = pairs[(keys >> np.uint64(8 * SPLIT)).astype(np.int64), (keys & np.uint64(0xFF)).astype(np.int64)]
        ruled_out, ruled_kinds = np.bincount(of, np.where(seen > 0, after, 0))[here], kinds
        if length > SPLIT:
            keys, seen, entry = shorter, seen_shorter, place[entry]
    followed, single = pairs > 0, pairs.sum(axis=0)
    kinds = followed.sum(axis=1)[near]
    predict(pairs[near, last], pairs.sum(axis=1)[near], kinds)
    ruled_out, ruled_kinds = (followed @ single)[near], kinds
    kinds = np.full(len(runs), (single > 0).sum())
    predict(single[last], np.full(len(runs), single.sum()), kinds)
    total[missing] += -np.log10(256 - kinds[missing])
    return total


def part_of(keys: np.ndarray, parts: int, salt: int = 0) -> np.ndarray:
    """The part that collects each key from all blocks."""
    return (mix(keys, salt) % np.uint64(parts)).astype(np.int64)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def sum_runs(asked: pa.Table, parts: int) -> pa.Table:
    """Each distinct run of one part once, with its count in all blocks, by the two nearest bytes of its context."""
    rows, keys = [], _joined(asked["runs"], "<u8")
    if len(keys):
        runs, counts, _ = _summed(keys, _joined(asked["run_counts"], "<u4").astype(np.int64))
        contexts = part_of(runs >> np.uint64(32), parts, 2)
        order = np.argsort(contexts, kind="stable")
        first = _distinct(contexts[order])
        rows = [(asked["part"][0].as_py(), int(contexts[at[0]]), runs[at].tobytes(), counts[at].tobytes())
                for at in np.split(order, first[1:])]
    return pa.table([pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["part", "contexts", "runs", "run_counts"])


def score_contexts(summed: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Scores of distinct runs, given with all others of their contexts."""
    runs = _joined(summed["runs"], "<u8")
    order, scores = np.argsort(runs), np.empty(len(runs))
    scores[order] = score_runs(runs[order], _joined(summed["run_counts"], "<i8")[order], pairs)
    cut = np.cumsum([len(x) // 8 for x in summed["runs"].to_pylist()])[:-1]
    return pa.table([summed["part"], summed["runs"], pa.array([x.tobytes() for x in np.split(scores, cut)], pa.binary())],
                    names=["part", "runs", "run_scores"])


def score_texts(df: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text",
                parts_per_block: float = 1.0) -> DataFrame:
    """Score every text with PPM and with a smoothed word frequency model.

    Both learn from all rows for which ``training`` (a condition on ``id``)
    holds; a row with a null id does not train. Capitals A-Z count as small letters. Returns the number of
    words and one end per text, how many of these the training texts hold, the
    number of training words, and the log10 probability of the text under the
    word model (``base_score``) and under PPM (``score``).

    A null text counts as empty: it consists of its end only. Without training
    rows all bytes are equally likely. Repeated rows are scored each; an empty
    table gives no rows; other columns are not read.
    """
    docs, blocks = in_blocks(df, id_col, text_col)
    docs = docs.withColumn("trains", F.coalesce(training, F.lit(False)))
    parts = max(1, round(blocks * parts_per_block))
    pairs = count_byte_pairs(docs.where("trains"))

    def tables(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs and for words: all with their document, where distinct ones begin, these, and their parts."""
        out = []
        for kind, all_of in enumerate(_per_document(block["text"])):
            keys = all_of >> DOC_BITS
            first = _distinct(keys)
            out.append((all_of, first, keys[first], part_of(keys[first], parts, kind)))
        return out

    def ask(block: pa.Table) -> pa.Table:
        trains = block["trains"].to_numpy().astype(np.float64)
        columns = []
        for all_of, first, keys, part in tables(block):
            counts = np.add.reduceat(trains[(all_of & np.uint64(0xFFFF)).astype(np.int64)], first).astype("<u4")
            order = np.argsort(part, kind="stable")
            cut = np.searchsorted(part[order], np.arange(1, parts))
            columns += [[x.tobytes() for x in np.split(v[order], cut)] for v in (keys, counts)]
        number = block["block"][0].as_py()
        return pa.table([pa.array([number] * parts, pa.int32()), pa.array(range(parts), pa.int32()),
                         *(pa.array(c, pa.binary()) for c in columns)],
                        names=["block", "part", "runs", "run_counts", "words", "word_counts"])

    def answer(asked: pa.Table, scored: pa.Table) -> pa.Table:
        runs, scores = _joined(scored["runs"], "<u8"), _joined(scored["run_scores"], "<f8")
        order = np.argsort(runs)
        runs, scores = runs[order], scores[order]
        out = [[scores[np.searchsorted(runs, np.frombuffer(x, "<u8"))].tobytes() for x in asked["runs"].to_pylist()]]
        words, total, different = _joined(asked["words"], "<u8"), 0, 0
        if len(words):
            _, sums, place = _summed(words, _joined(asked["word_counts"], "<u4").astype("<i8"))
            total, different = int(sums.sum()), int((sums > 0).sum())
            cut = np.cumsum([len(x) // 8 for x in asked["words"].to_pylist()])[:-1]
            out.append([x.tobytes() for x in np.split(sums[place], cut)])
        else:
            out.append([b""] * len(asked))
        n = len(asked)
        return pa.table([asked["block"], asked["part"], pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary()),
                         pa.array([total] * n, pa.int64()), pa.array([different] * n, pa.int64())],
                        names=["block", "part", "run_scores", "word_counts", "all_words", "different_words"])

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        n = len(block)
        replies = sorted(answers.to_pylist(), key=lambda row: row["part"])
        trained, different = (sum(row[c] for row in replies) for c in ("all_words", "different_words"))
        results = []
        for (all_of, first, keys, part), column, kind in zip(tables(block), ("run_scores", "word_counts"), ("<f8", "<i8")):
            value = np.empty(len(keys), dtype=kind)
            value[np.argsort(part, kind="stable")] = np.frombuffer(b"".join(row[column] for row in replies), kind)
            each = np.repeat(value, np.diff(np.append(first, len(all_of))))
            results.append(((all_of & np.uint64(0xFFFF)).astype(np.int64), each))
        (doc, log_p), (word_doc, count) = results
        tokens = np.bincount(word_doc, minlength=n)
        base = np.bincount(word_doc, np.log10(count + 0.5), n) - tokens * np.log10(trained + 0.5 * (different + 1))
        return pa.table([block["id"], pa.array(tokens, pa.int64()), pa.array(np.bincount(word_doc[count > 0], minlength=n), pa.int64()),
                         pa.array([trained] * n, pa.int64()), pa.array(base), pa.array(np.bincount(doc, log_p, n))],
                        names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    asked = docs.groupBy("block").applyInArrow(ask, QUESTIONS)
    scored = (asked.groupBy("part").applyInArrow(lambda rows: sum_runs(rows, parts), SUMMED)
              .groupBy("contexts").applyInArrow(lambda rows: score_contexts(rows, pairs), SCORED))
    answers = asked.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(answer, ANSWERS)
    return finish_blocks(docs, answers, finish, SCORES)
