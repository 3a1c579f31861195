"""Pipeline from raw documents to packed training sequences.

Every stage takes the documents that the one before kept, written as Parquet,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, write_and_read
from marketlens.llm.fertility import drop_poor_texts
from marketlens.llm.language import drop_undetermined
from marketlens.llm.line_dedup import dedup_lines
from marketlens.llm.packing import pack_documents
from marketlens.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and unusually tokenised texts."""
    return drop_poor_texts(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language is unclear."""
    return drop_undetermined(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds; ``n_chars`` follows the text."""
    found = dedup_lines(docs).select("doc.*")
    if "n_chars" not in docs.columns:
        return found
    kind = docs.schema["n_chars"].dataType
    return found.withColumn("n_chars", F.char_length("text").cast(kind))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs, words=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1,024."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("line deduplication", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
