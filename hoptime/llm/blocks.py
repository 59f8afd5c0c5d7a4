"""Corpus-wide look-ups that never gather the corpus.

Documents are dealt into blocks of a few megabytes. Each block asks about its
distinct keys in one go; the questions of all blocks are answered by key
range, and the answers go back to their blocks, where they meet the texts
again. Only packed arrays are shuffled, a few per block and key range.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoptime.llm.row_keys import with_row_keys

BLOCK_BYTES = 6 << 20
BLOCK_ROWS = 16_000


def in_blocks(df: DataFrame, id_col: str, text_col: str, *more: Column) -> tuple[DataFrame, int]:
    """``id``, ``text`` (null as empty), ``block`` and further columns of every row, and the number of blocks."""
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *more)
    docs = with_row_keys(docs, "id", "row")  # rows without an id, or with the same one, are spread too
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    blocks = max(1, -(-(size[0] or 0) // BLOCK_BYTES), -(-size[1] // BLOCK_ROWS))
    return docs.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).drop("row"), blocks


def ask_corpus(blocks: DataFrame, ask: Callable[[pa.Table], pa.Table], questions: str,
               answer: Callable[[pa.Table], pa.Table], answers: str) -> DataFrame:
    """Collect every block's questions by ``part`` and return the answers, which name their ``block``."""
    return (blocks.groupBy("block").applyInArrow(ask, questions)
            .groupBy("part").applyInArrow(answer, answers))


def finish_blocks(blocks: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: StructType | str) -> DataFrame:
    """Bring the answers and the texts of each block together."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
