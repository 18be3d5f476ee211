"""From raw documents to packed training sequences.

Each stage takes (spark, docs, table_root) and returns what it keeps, with the columns of ``documents``; the last one
returns the packing. Stages are stored as Parquet and read back, so a lost executor repeats only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.common import read_table, stored
from sitepulse.llm.language import documents_in_known_languages
from sitepulse.llm.line_quality import clean_documents
from sitepulse.llm.near_duplicates import without_near_duplicates
from sitepulse.llm.packing import pack
from sitepulse.llm.secret_ledger import without_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop rejected documents, and template lines from the others."""
    return clean_documents(docs)


def language_identification(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    return documents_in_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return without_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents into sequences."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_identification", language_identification),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
