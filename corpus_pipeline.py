"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result as Parquet and reads it again, so that a lost executor costs one
stage at most and stages can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import numbered
from panelflow.llm.decontamination import find_contamination
from panelflow.llm.line_dedup import drop_repeated_lines
from panelflow.llm.packing import pack_documents
from panelflow.llm.quality_rules import judge
from panelflow.llm.simhash import near_duplicates
from panelflow.session import work_dir
from panelflow.sources.tables import read_table


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is such a column, set to the length of the text."""
    return docs.withColumns({f.name: F.length("text").cast(f.dataType) for f in docs.schema if f.name == "n_chars"})


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the lines that fail them from the others."""
    # A generator is evaluated once, where a filter would judge every text again.
    passed = F.explode(F.filter(F.array(judge(F.col("text"))), lambda m: m["kept"]))
    clean = docs.select(F.struct("*").alias("doc"), passed.alias("judged"))
    cleaned = clean.select(*[
        (F.col("judged.clean_text") if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns])
    return counted(cleaned)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete repeated runs of lines; a document that consists of them goes."""
    cut = drop_repeated_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    return counted(left.select(*docs.columns))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Documents are ordered by doc_id, null before all others, and then by their place
    in the stored table.  Different texts with the same doc_id, or none, all stay.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    first = (
        rows.select("row", "doc.doc_id").join(groups, "row")
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    )
    return rows.join(first, "row", "left_semi").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text, each row by its own text."""
    rows = numbered(docs)
    found = find_contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", simhash_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{stage.__name__}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
