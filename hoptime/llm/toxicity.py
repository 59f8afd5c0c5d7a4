"""Toxicity classifier on subword-bag embeddings.

A word is the average of the vectors of its character n-grams; a linear
softmax on that average tells toxic words from others. Vectors and softmax are
trained together, so a misspelt or inflected word that was never seen is
judged by the n-grams it shares with known ones. A document is scored by the
average over its few most toxic words, calibrated on labelled documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of

BUCKET_BITS = 17
SHORTEST, LONGEST = 3, 7
WIDTH = 24  # longer words are judged in overlapping pieces of this many bytes
SPREAD = np.uint64(0x9E3779B97F4A7C15)

_letters = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c in b"@$*" or c >= 128 else 32
                 for c in range(256))

WORDS_SQL = "word binary, toxic long, n long"
WORDS = pa.schema([("word", pa.binary()), ("toxic", pa.int64()), ("n", pa.int64())])
POOLED_SQL = "doc_id long, pooled double"
POOLED = pa.schema([("doc_id", pa.int64()), ("pooled", pa.float64())])


def words_of(text: str) -> list[bytes]:
    """Lower-case words without punctuation; very long ones in overlapping pieces."""
    words = text.lower().encode().translate(_letters).split()
    if max(map(len, words), default=0) > WIDTH:
        words = [w[i:i + WIDTH] for w in words for i in range(0, max(1, len(w) - LONGEST), WIDTH - LONGEST)]
    return words


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of words (word edges included), and which cells hold one."""
    marked = np.zeros((len(words), WIDTH + 2 + LONGEST), dtype=np.uint64)
    letters = np.array(words, dtype=f"S{WIDTH}").view(np.uint8).reshape(len(words), WIDTH)
    length = np.array([len(w) for w in words])
    marked[:, 0] = 60
    marked[:, 1:WIDTH + 1] = letters
    marked[np.arange(len(words)), length + 1] = 62
    span = WIDTH + 2
    state, ids, holds = np.zeros((len(words), span), dtype=np.uint64), [], []
    for n in range(1, LONGEST + 1):
        state = state * np.uint64(257) + marked[:, n - 1:n - 1 + span]
        if n >= SHORTEST:
            ids.append(((state + np.uint64(n)) * SPREAD) >> np.uint64(64 - BUCKET_BITS))
            holds.append(np.arange(span)[None, :] + n <= length[:, None] + 2)
    return np.concatenate(ids, axis=1).astype(np.int64), np.concatenate(holds, axis=1)


@dataclass
class ToxicityModel:
    """``weights``: each bucket's vector times the softmax's weights; the rest calibrates documents."""

    weights: np.ndarray
    bias: float
    top: int = 3
    scale: float = 1.0
    shift: float = 0.0

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        ids, holds = subwords(words)
        return (self.weights[ids] * holds).sum(axis=1) / np.maximum(1, holds.sum(axis=1)) + self.bias

    def probability(self, pooled: Column) -> Column:
        return 1 / (1 + F.exp(-(pooled * F.lit(self.scale) + F.lit(self.shift))))


def train_words(words: list[bytes], toxic: np.ndarray, seen: np.ndarray, *, size: int = 8, passes: int = 12,
                batch: int = 4096, rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Train n-gram vectors and softmax together on words and the share of toxic documents among theirs."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, size))
    softmax = np.zeros((size, 2))
    softmax[:, 1] = rng.normal(0, 0.3, size)
    bias = np.zeros(2)
    moved, moved_softmax = np.full(vectors.shape, 1e-6), np.full(softmax.shape, 1e-6)
    target, weight = toxic / np.maximum(1, seen), np.minimum(seen, 20) ** 0.5
    for _ in range(passes if len(words) else 0):
        order = rng.permutation(len(words))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            ids, holds = subwords([words[i] for i in chosen])
            rows, cells = np.nonzero(holds)
            flat, many = ids[rows, cells], holds.sum(axis=1)
            first = np.concatenate([[0], np.cumsum(many)[:-1]])
            mean = np.add.reduceat(vectors[flat], first, axis=0) / many[:, None]
            logits = mean @ softmax + bias
            logits -= logits.max(axis=1, keepdims=True)
            p = np.exp(logits)
            p /= p.sum(axis=1, keepdims=True)
            truth = np.stack([1 - target[chosen], target[chosen]], axis=1)
            error = (p - truth) * (weight[chosen] / weight[chosen].mean())[:, None]
            back = (error @ softmax.T / many[:, None])[rows]
            step = np.stack([np.bincount(flat, back[:, d], 1 << BUCKET_BITS) for d in range(size)], axis=1)
            head = mean.T @ error / len(chosen)
            moved += step ** 2
            moved_softmax += head ** 2
            vectors -= rate * step / np.sqrt(moved)
            softmax -= 0.1 * head / np.sqrt(moved_softmax)
            bias -= 0.5 * error.mean(axis=0)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def pool_documents(df: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    """The average score of each document's most toxic words (fewer words: the rest count as harmless)."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # 2^17 numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, out = shared.value, {}, RowBuffer(POOLED)
        for batch in batches:
            ids = batch["id"].to_pylist()
            for at in range(0, len(ids), 256):
                texts = [set(words_of(t)) for t in texts_of(batch["text"].slice(at, 256))]
                if len(known) > 300_000:
                    known = {}
                new = list(set().union(*texts) - known.keys())
                for i in range(0, len(new), 8192):
                    known.update(zip(new[i:i + 8192], model.word_scores(new[i:i + 8192]).tolist()))
                for doc_id, words in zip(ids[at:at + 256], texts):
                    best = heapq.nlargest(model.top, map(known.__getitem__, words))
                    best += [model.bias - 3.0] * (model.top - len(best))
                    yield from out.add((doc_id, sum(best) / model.top))
        yield from out.flush()

    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, POOLED_SQL)


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = 20_000, least_seen: int = 2) -> ToxicityModel:
    """Fit the classifier on at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows with a null label or id are left out, and of equal texts one is
    used. Without labelled rows of both kinds, every document scores low.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("long").alias("toxic"))
              .orderBy(F.xxhash64("_id")).limit(sample))
    texts = (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "_id").dropDuplicates(["text"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, seen, out = Counter(), Counter(), RowBuffer(WORDS, max_rows=20_000)
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), texts_of(batch["text"])):
                words = set(words_of(text))
                seen.update(words)
                if label:
                    toxic.update(words)
        for word, n in seen.items():
            yield from out.add((word, toxic[word], n), 16)
        yield from out.flush()

    words = (texts.select("toxic", "text").mapInArrow(count, WORDS_SQL).groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("n") >= least_seen)
             .orderBy("word").toPandas())
    model = train_words([bytes(w) for w in words["word"]], words["toxic"].to_numpy(float), words["n"].to_numpy(float))
    pooled = (pool_documents(texts, model, "_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
              .select("pooled", "toxic").toPandas())
    x, y = pooled["pooled"].to_numpy(float), pooled["toxic"].to_numpy(float)
    if y.min(initial=1) == y.max(initial=0) or not len(y):
        model.scale, model.shift = 0.0, -4.0
        return model
    middle, spread = x.mean(), x.std() + 1e-9
    z, (a, b) = (x - middle) / spread, (1.0, float(np.log(y.mean() / (1 - y.mean()))))
    for _ in range(50):  # Newton steps of a logistic fit, with a light pull of the slope to zero
        p = 1 / (1 + np.exp(-(a * z + b)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([((p - y) * z).sum() + 0.01 * a, (p - y).sum()])
        hessian = np.array([[(w * z * z).sum() + 0.01, (w * z).sum()], [(w * z).sum(), w.sum()]])
        a, b = np.array([a, b]) - np.linalg.solve(hessian, gradient)
    model.scale, model.shift = float(a / spread), float(b - a * middle / spread)
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """The probability that each document is toxic, and whether it reaches ``threshold``.

    Null and empty texts have no words and score low; repeated rows are
    scored each; an empty table gives no rows; other columns are not read.
    """
    score = model.probability(F.col("pooled"))
    return pool_documents(df, model, id_col, text_col).select(
        "doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
