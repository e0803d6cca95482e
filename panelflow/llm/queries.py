"""The corpus operators with production parameters, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import (
    decontamination, hidden_markov, language_id, line_crf, line_dedup, packing, quality_rules, sharding, simhash, toxicity,
    whitening,
)
from panelflow.llm.common import id_remainder, labelled_sample
from panelflow.sources.tables import read_table

#: Most labelled documents that a classifier is fitted on.
FIT_ROWS = 20_000


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the fit."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    found = language_id.predict_language(documents, language_id.learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = hidden_markov.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(labelled_sample(documents, labels.where(~held_out), "toxic", FIT_ROWS))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 512 to 8192 tokens that hold all documents."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones have."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of a benchmark."""
    return decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its lines; a quarter of the labels is held out of the fit."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    weights = line_crf.learn_line_quality(labelled_sample(documents, labels.where(~held_out), "quality", FIT_ROWS))
    return line_crf.score_line_quality(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_lines", "n_bad_lines")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is added."""
    placed = sharding.assign_shards(
        read_table(spark, tables_dir, "documents"), sharding.even_tree(shards), sharding.even_tree(shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its first four principal components; deviation is null if it exceeds a long."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
