"""Token files: all documents' ids in document order, grammar-compressed.

A token file is a Parquet folder with one row per shard of about a million
ids. The row holds the shard's grammar (see ``repair``) and, per document, its
id and number of token ids. Documents follow each other in ascending order
within a shard and from shard to shard; no document spans two shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.llm.repair import Grammar, compress, decode_range
from hoptime.llm.tokens import encode, load_encoding

SHARDS = pa.schema([("task", pa.int32()), ("part", pa.int32()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("base", pa.int64()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
                    ("symbols", pa.binary())])
SHARDS_SQL = ("task int, part int, n_ids long, doc_ids array<long>, doc_tokens array<long>, base long, "
              "rules binary, rule_lengths binary, symbols binary")
DOCS = pa.schema([("task", pa.int32()), ("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                  ("n_tokens", pa.int64()), ("token_ids", pa.binary())])
DOCS_SQL = "task int, part int, doc_id long, start long, n_tokens long, token_ids binary"

SMALL = 500_000


def write_token_files(df: DataFrame, path: str, tokenizer: str, *, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shard_ids: int = 1 << 20) -> None:
    """Tokenize all documents, each followed by ``end_id``, and write them in ascending id order.

    A null text counts as empty; a null id comes first; rows with equal ids
    are ordered by text; a document longer than ``shard_ids`` gets a shard of
    its own; an empty table gives a folder without rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, part = load_encoding(tokenizer), TaskContext.get().partitionId(), 0
        docs: list[tuple[int, np.ndarray]] = []
        waiting = 0

        def shard() -> pa.RecordBatch:
            grammar = compress(np.concatenate([ids for _, ids in docs]))
            row = (task, part, waiting, [d for d, _ in docs], [len(ids) for _, ids in docs], grammar.base,
                   grammar.rules.tobytes(), grammar.lengths.tobytes(), grammar.symbols.tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, SHARDS.types)], schema=SHARDS)

        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), texts_of(batch["text"])):
                ids = encode(encoding, text, end_id)
                if docs and waiting + len(ids) > shard_ids:
                    yield shard()
                    docs, waiting, part = [], 0, part + 1
                docs.append((doc_id, ids))
                waiting += len(ids)
        if docs:
            yield shard()

    (df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
       .repartitionByRange("id").sortWithinPartitions("id", "text")
       .mapInArrow(run, SHARDS_SQL)
       .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """One row per document: its id, where it starts among all ids, and its ids.

    ``token_ids`` holds little-endian 32-bit integers, the end id included.
    With ``doc_ids``, only these documents are returned: shards without them
    are skipped, and of the others only the symbols that cover them are expanded.
    """
    shards = spark.read.schema(SHARDS_SQL).parquet(path)
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("task", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    if shards.count() <= SMALL:  # one short row per million ids; with more, both sides are shuffled
        starts = F.broadcast(starts)

    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<long>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(DOCS)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in SHARDS.names}
                grammar = Grammar(row["base"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                                  np.frombuffer(row["rule_lengths"], "<u4"), np.frombuffer(row["symbols"], "<u4"))
                whole, at = decode_range(grammar, 0, row["n_ids"]) if wanted is None else None, 0
                for doc_id, length in zip(row["doc_ids"], row["doc_tokens"]):
                    if wanted is None or doc_id in wanted:
                        ids = decode_range(grammar, at, length) if whole is None else whole[at:at + length]
                        yield from out.add((row["task"], row["part"], doc_id, at, length, ids.tobytes()), 64 + 4 * length)
                    at += length
        yield from out.flush()

    return (shards.mapInArrow(run, DOCS_SQL).join(starts, ["task", "part"])
            .select("doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "token_ids"))
