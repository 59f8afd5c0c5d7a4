"""From raw documents to packed training sequences.

Toxic documents go first, then documents of low quality; of each group of
near-duplicates one stays; passages that an earlier document holds are cut;
what remains is packed into sequences. Every stage reads what the stage before
it has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.llm.near_duplicates import near_duplicates
from hoptime.llm.packing import pack_examples
from hoptime.llm.quality import judge_quality
from hoptime.llm.repeated_passages import cut_repeated_passages
from hoptime.llm.row_keys import with_row_keys
from hoptime.llm.tokens import tokenizer_file
from hoptime.llm.toxicity import fit_toxicity, score_toxicity
from hoptime.session import new_run_dir
from hoptime.sources.tables import read_table


KEY = "_row_key"  # verdicts hold for rows, as ids may be missing or shared


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose key is not among the ids of ``rejected``."""
    return keyed.join(rejected.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fit on the labelled ones, does not reject."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    keyed = with_row_keys(docs, "doc_id", KEY)
    return _without(keyed, score_toxicity(keyed, model, id_col=KEY).where("predicted = 1"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = with_row_keys(docs, "doc_id", KEY)
    return _without(keyed, judge_quality(keyed, id_col=KEY).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    keyed = with_row_keys(docs, "doc_id", KEY)
    return _without(keyed, near_duplicates(keyed, id_col=KEY).where("doc_id <> class_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut_repeated_passages(with_row_keys(docs, "doc_id", KEY), id_col=KEY, whole_characters=True).select(
        *[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_examples(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
