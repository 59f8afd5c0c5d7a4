"""The operators applied to whole stored tables.

Every function takes the session and the folder that holds the tables, runs
its operator with production settings over all rows, and returns a compact
result: ids, counts and checksums derived from the operator's real output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.llm import (language_model, near_duplicates, packing, quality, repeated_passages, repeated_words, search,
                         sharding, token_alignment, token_files, toxicity, transducer)
from hoptime.llm.tokens import tokenizer_file
from hoptime.session import new_run_dir
from hoptime.sources.tables import read_table


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_examples(read_table(spark, tables_dir, "documents"),
                                   tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 24 shards of near-equal bytes, and its place there."""
    rows = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def recoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's tokens and of the text they decode to."""
    codes = transducer.encode_and_decode(read_table(spark, tables_dir, "documents"),
                                         tokenizer_file("word_bpe_49k.json"))
    return codes.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back, and list what they hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def held_out(row_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by a checksum of its id written as text."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds == fold


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The classifier, fit on labelled documents outside the held-out quarter."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 4, 2))
    return toxicity.fit_toxicity(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the ids never takes part in training."""
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scores.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return search.search(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a language model trained on four fifths of them."""
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out("id", 5, 1))
    return scores.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are cut."""
    texts = repeated_passages.cut_repeated_passages(read_table(spark, tables_dir, "documents"))
    return texts.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a checksum of the groups they form."""
    aligned = token_alignment.align_tokenizers(read_table(spark, tables_dir, "documents"),
                                               tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", checksum).drop("groups")


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once runs of 20 words that occur earlier are removed."""
    texts = repeated_words.cut_repeated_words(read_table(spark, tables_dir, "documents"))
    return texts.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
