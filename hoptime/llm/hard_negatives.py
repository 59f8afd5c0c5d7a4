"""Hard negatives for anchors: close rows of another label, found exactly.

Anchors that point the same way form a cluster. A candidate's inner product
with any member is at most the member's length times the candidate's length
times the cosine of the angle left between the candidate and the cluster's
cone. Sorting the candidates by that bound once gives a list that all members
share: each walks it until the bound shows that nothing further can count.

Anchors and candidates are dealt into tiles of bounded size, so no task sees
all of either. Two rounds are needed, as the scores that negatives may have
depend on the anchor's best positives in the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.llm.row_keys import with_row_keys

STEP = 512  # candidates that members look at before they check the bound again
FIT_ROWS = 10_000  # anchors that the clusters are fit on
HITS = "anchor long, wish int, id long, score long"


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), dtype=np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one (zeros stay), and their lengths."""
    length = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    return rows / np.where(length > 0, length, 1)[:, None], length


def fit_clusters(rows: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Centres of directions, by k-means with cosines."""
    unit, _ = directions(rows)
    centres = unit[np.linspace(0, len(unit) - 1, clusters).astype(int)] if len(unit) else unit
    for _ in range(rounds):
        nearest = np.argmax(unit @ centres.T, axis=1) if len(centres) else np.zeros(0, int)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        moved, length = directions(sums)
        centres = np.where(length[:, None] > 0, moved, centres)
    return centres


@dataclass
class Wishes:
    """What the members of a cluster look for: the best ``k`` scores from ``low`` to ``high``."""

    member: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


def shared_walk(members: np.ndarray, member_rows: np.ndarray, member_labels: np.ndarray, wishes: Wishes,
                candidates: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Wish, candidate and score of all that can be among a wish's best; surely all of these, and few others."""
    unit, length = directions(members)
    centre, _ = directions(unit.sum(axis=0, keepdims=True))
    widest = np.arccos(np.clip(unit @ centre[0], -1, 1)).max(initial=0)
    toward, size = directions(candidates)
    gap = np.maximum(0, np.arccos(np.clip(toward @ centre[0], -1, 1)) - widest)
    bound = size * np.cos(gap) + 1e-6 * (1 + size)  # more than rounding can take away
    order = np.argsort(-bound, kind="stable")
    bound = bound[order]
    best = np.full((len(wishes.member), wishes.k), -np.inf)
    open_wishes, found = np.flatnonzero(wishes.low <= wishes.high), []
    for start in range(0, len(order), STEP):
        reach = np.maximum(wishes.low[open_wishes], best[open_wishes].min(axis=1))
        open_wishes = open_wishes[length[wishes.member[open_wishes]] * bound[start] + 1e-6 >= reach]
        if not len(open_wishes):
            break
        at = order[start:start + STEP]
        asked, of = np.unique(wishes.member[open_wishes], return_inverse=True)
        score = members[asked] @ candidates[at].T
        usable = ((member_labels[asked][:, None] == labels[at]) == wishes.same_label) & (
            member_rows[asked][:, None] != rows[at])
        score = np.where(usable, score, -np.inf)[of]
        score[(score < wishes.low[open_wishes, None]) | (score > wishes.high[open_wishes, None])] = -np.inf
        wish, place = np.nonzero((score > -np.inf) & (score >= best[open_wishes].min(axis=1)[:, None]))
        found.append((open_wishes[wish], at[place], score[wish, place]))
        both = np.concatenate([best[open_wishes], score], axis=1)
        best[open_wishes] = np.partition(both, both.shape[1] - wishes.k, axis=1)[:, -wishes.k:]
    wish, place, score = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, int)] * 3
    stays = score >= best[wish].min(axis=1, initial=np.inf)
    return wish[stays], place[stays], score[stays]


def mine_hard_negatives(df: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                        clusters: int | None = None, tile_values: int = 1 << 20) -> DataFrame:
    """For each anchor and each of its best positives, the closest rows of another label within a band of scores.

    Scores are inner products of the vectors times ``scale``, rounded down.
    Positives are the ``positives`` other rows of the anchor's label with the
    highest scores. A negative's score must be ``least_percent`` to
    ``most_percent`` of the positive's; the highest ``negatives`` are returned.
    Ties go to smaller ids; with fewer rows, all are returned.

    Rows without a label or id, and vectors that are null or hold null or
    non-finite components take no part. Shorter vectors count as filled up with
    zeros. Rows with equal ids are rows of their own. An empty table gives no
    rows, and other columns are left out.

    The clusters (about the root of the number of anchors) are fit on at most
    10,000 anchors. They only decide how far each list is walked, not what is found.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    wanted = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable
    values = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = with_row_keys(df.where(wanted).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), values.alias("values"),
        anchors.alias("is_anchor")), "id", "row")
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("values"))).first()
    width = max(1, width or 0)
    shards = max(1, -(-total * width // tile_values))
    members = max(1, tile_values // 8 // width)  # anchors of a tile
    sample = rows.where("is_anchor").orderBy(F.xxhash64("row")).limit(FIT_ROWS).select("values").toArrow()
    fit = matrix(sample["values"], width)
    centres = fit_clusters(fit, min(len(fit), clusters or max(1, round(asked ** 0.5))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, _ = directions(matrix(batch["values"], width))
            nearest = np.argmax(unit @ centres.T, axis=1) if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))],
                                             names=[*batch.schema.names, "cluster"])

    clustered = rows.where("is_anchor").select("row", "id", "label", "values").mapInArrow(
        assign, "row long, id long, label long, values array<long>, cluster int")
    # Clusters follow each other; a tile takes whole ones where they fit, and a large one is spread over several.
    sizes = dict(clustered.groupBy("cluster").count().collect())
    before = np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(len(centres))])]).tolist()
    starts, spread = (F.array(*map(F.lit, x or [0])) for x in (before[:-1], [sizes.get(i, 0) for i in range(len(centres))]))
    place = F.get(starts, F.col("cluster")) + F.pmod(F.xxhash64("row"), F.get(spread, F.col("cluster")))
    clustered = clustered.withColumn("tile", F.floor(place / members).cast("int"))
    tiles = max(1, -(-asked // members))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    candidates = rows.select("row", "id", "label", "values", shard.alias("shard"), every(tiles).alias("tile"))

    def search(anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best of every shard for each anchor's wishes, the lists of bounds ``low`` and ``high``."""
        def tile(mine: pa.Table, others: pa.Table) -> pa.Table:
            a, x = matrix(mine["values"], width), matrix(others["values"], width)
            if float(np.abs(a).max(initial=0)) * float(np.abs(x).max(initial=0)) * width < 2 ** 53:
                a, x = a.astype(np.float64), x.astype(np.float64)  # exact below 2^53, and much faster
            a_rows, a_labels, cluster = (mine[c].to_numpy() for c in ("row", "label", "cluster"))
            ids, x_rows, x_labels = (others[c].to_numpy() for c in ("id", "row", "label"))
            low, high = mine["low"].to_pylist(), mine["high"].to_pylist()
            hits = [(np.zeros(0, np.int64),) * 4]
            for c in np.unique(cluster):
                at = np.flatnonzero(cluster == c)
                owner = np.repeat(np.arange(len(at)), [len(low[i]) for i in at])
                number = np.concatenate([np.arange(len(low[i])) for i in at])
                wishes = Wishes(owner, *(np.array([v for i in at for v in b[i]], dtype=np.float64) for b in (low, high)),
                                same_label, k)
                wish, of, score = shared_walk(a[at], a_rows[at], a_labels[at], wishes, x, x_rows, x_labels)
                hits.append((a_rows[at][owner[wish]], number[wish], ids[of], score.astype(np.int64)))
            anchor, number, found, score = (np.concatenate(c) for c in zip(*hits))
            return pa.table([pa.array(anchor), pa.array(number.astype(np.int32)), pa.array(found), pa.array(score)],
                            names=["anchor", "wish", "id", "score"])

        hits = (anchors.withColumn("shard", every(shards)).groupBy("tile", "shard")
                .cogroup(candidates.groupBy("tile", "shard")).applyInArrow(tile, HITS))
        rank = F.row_number().over(Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id"))
        return hits.withColumn("rank", rank).where(F.col("rank") <= k)

    anything = [F.array(F.lit(sign * float("inf"))).alias(c) for c, sign in (("low", -1), ("high", 1))]
    best = search(clustered.select("*", *anything), True, positives)
    pairs = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    paired = clustered.join(pairs, clustered["row"] == pairs["anchor"]).drop("anchor")
    low = F.transform("positives", lambda p: F.ceil(p["score"] * least_percent / 100).cast("double"))
    high = F.transform("positives", lambda p: F.floor(p["score"] * most_percent / 100).cast("double"))
    found = search(paired.select(*clustered.columns, low.alias("low"), high.alias("high")), False, negatives)
    positive = F.get("positives", F.col("wish"))
    return (found.join(paired.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "positives"), "anchor")
            .select("anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
