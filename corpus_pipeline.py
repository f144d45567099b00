"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.llm.common import documents, prepare_text_session, tokenizer_file, written
from logsieve.llm.fuzzy_lines import dedupe_lines
from logsieve.llm.near_copies import drop_near_copies
from logsieve.llm.packing import pack_documents
from logsieve.llm.quality_model import keep_good
from logsieve.llm.secrets import mask_secrets
from logsieve.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, does not reject."""
    prepare_text_session(spark)
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has, or nearly has."""
    return dedupe_lines(docs).select(*docs.columns)


def copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with credentials masked."""
    return mask_secrets(docs, tokenizer_file("word_bpe_49k.json"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near copies", copies),
    ("secret scan", secrets),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before
    the next stage reads it."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
