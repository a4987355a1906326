"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir) whose result is written before the next
one reads it: documents of poor quality go, one of each group of near duplicates stays,
secrets are masked, and what is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm.host_quality import good_documents
from churnwise.llm.near_duplicates import first_of_each_group
from churnwise.llm.packing import pack_documents
from churnwise.llm.secret_scan import redact_secrets
from churnwise.llm.subwords import tokenizer_file
from churnwise.llm.tables import materialised
from churnwise.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that pass them."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return first_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and their lengths up to date."""
    return redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result but the last is written first."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialised(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
