"""Exact top-k search by inner product with the MaxScore method.

Vectors are postings: one list of values per dimension. For each query the
dimensions are ordered by how much they can add. Those at the end that even
together cannot reach the k-th best score found so far are not essential: they
are probed only for candidates that the essential ones leave competitive.

A task sees one block of queries and one shard of the candidates, whatever the
size of the tables; the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
BLOCKS = pa.schema([("ids", pa.binary()), ("postings", pa.binary())])


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``values``, each component times ``scale`` rounded down; unusable vectors are left out."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("values")))


def _pack(rows: pa.RecordBatch | pa.Table) -> tuple[bytes, bytes]:
    """Ids, and values by dimension; shorter vectors are filled up with zeros."""
    values = [np.asarray(v, dtype=np.int64) for v in rows["values"].to_pylist()]
    postings = np.zeros((max(map(len, values), default=0), len(values)), dtype="<i8")
    for i, v in enumerate(values):
        postings[:len(v), i] = v
    return np.array(rows["id"].to_pylist(), "<i8").tobytes(), postings.tobytes()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 4096):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in _pack(batch.slice(at, 4096))],
                                             schema=BLOCKS)


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray,
                  high: np.ndarray, k: int, bar: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Candidates of a block that may be among the k best of one query, the block's k best included if they
    reach ``bar``: scores and their places.

    ``postings`` holds one list per dimension; ``low`` and ``high`` bound its
    values; ``bar`` is a score that k other candidates reach.
    """
    most = np.maximum(query * low, query * high)
    order = np.argsort(np.minimum(query * low, query * high) - most, kind="stable")
    rest = np.concatenate([np.cumsum(most[order][::-1])[::-1], [0]])  # what the dimensions from here on can add
    alive = np.flatnonzero(ids != own)
    if len(alive) >= k:  # any k candidates give a score that the k best cannot be below
        some = query @ postings[:, alive[:16 * k]]
        bar = max(bar, np.partition(some, len(some) - k)[len(some) - k])
    reach = np.flatnonzero(rest < bar)
    at = max(1, reach[0]) if len(reach) else len(order)
    partial = (query[order[:at]] @ postings[order[:at]])[alive]
    while True:
        stays = partial + rest[at] >= bar
        alive, partial = alive[stays], partial[stays]
        if at >= len(order):
            return partial, alive
        dims = order[at:at + 8]
        partial = partial + query[dims] @ postings[np.ix_(dims, alive)]
        at = min(at + 8, len(order))


def search(queries: DataFrame, candidates: DataFrame, k: int, *, id_col: str = "vec_id",
           vector_col: str = "embedding", scale: int = 256, block: int = 1024, shard: int = 1 << 17) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for every query.

    Components are multiplied by ``scale`` and rounded down first. A query
    never finds the row with its own id. Ties go to the smaller id. With
    fewer than ``k`` candidates, all are returned. Vectors that are null or
    hold null or non-finite components take no part; shorter vectors count as
    filled up with zeros; empty tables give no rows. ``block`` queries meet
    about ``shard`` candidates in a task.
    """
    wanted = whole_numbers(queries, id_col, vector_col, scale)
    blocks, shards = max(1, -(-wanted.count() // block)), max(1, -(-candidates.count() // shard))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def gather(rows: pa.Table) -> pa.Table:
        ids, postings = _pack(rows)
        return pa.table({"block": rows["block"].slice(0, 1), "query_ids": pa.array([ids], pa.binary()),
                         "query_postings": pa.array([postings], pa.binary())})

    asked = (wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")
             .applyInArrow(gather, "block int, query_ids binary, query_postings binary")
             .withColumn("shard", every(shards)))
    against = (whole_numbers(candidates, id_col, vector_col, scale)
               .mapInArrow(_blocks, "ids binary, postings binary")
               .withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
               .withColumn("block", every(blocks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best_yet = None, np.zeros((0, k))
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                q = np.frombuffer(row["query_postings"], "<i8").reshape(-1, len(query_ids))
                x = np.frombuffer(row["postings"], "<i8").reshape(-1, len(ids))
                size = max(len(q), len(x))
                q, x = (np.pad(m, ((0, size - len(m)), (0, 0))) for m in (q, x))
                if size == 0:
                    q, x = np.zeros((1, len(query_ids)), np.int64), np.zeros((1, len(ids)), np.int64)
                # products in floating point are exact below 2^53, and much faster
                if float(np.abs(q).max()) * float(np.abs(x).max()) * max(1, size) < 2 ** 53:
                    q, x = q.astype(np.float64), x.astype(np.float64)
                low, high = x.min(axis=1), x.max(axis=1)
                if row["block"] != block:
                    block, best_yet = row["block"], np.full((len(query_ids), k), -np.inf)
                found = []
                for i, own in enumerate(query_ids):
                    score, at = best_of_block(np.ascontiguousarray(q[:, i]), own, ids, x, low, high, k, best_yet[i, 0])
                    best = np.lexsort((ids[at], -score))[:k]
                    best_yet[i] = np.sort(np.concatenate([best_yet[i], score[best]]))[-k:]  # the k-th best comes first
                    found.append((np.full(len(best), own), ids[at[best]], score[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (against.join(asked, ["block", "shard"]).select("block", "query_ids", "query_postings", "ids", "postings")
            .mapInArrow(run, "query_id long, vec_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
