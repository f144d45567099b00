"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from logsieve.config import fresh_dir, prepare_session
from logsieve.sources import fs
from logsieve.sources.tables import read_table

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = r"\x20\x09-\x0D"


# Rows that reach a Python worker at once; texts are long.
TEXT_ROWS = 1000


def prepare_text_session(spark: SparkSession) -> None:
    """Session settings for jobs that pass whole texts to Python workers."""
    prepare_session(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table, in a session prepared for the jobs."""
    prepare_text_session(spark)
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_passing: ContextVar[tuple[str, ...]] = ContextVar("passing", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables :func:`written` inside are removed at the end, except lasting ones.

    Where one such block stands inside another, the lasting tables of the inner one
    are removed at the end of the outer one.
    """
    folder = fresh_dir(spark, "steps")
    before = _passing.set((*_passing.get(), folder))
    try:
        yield
    finally:
        _passing.reset(before)
        fs.remove(spark, folder)


def written(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again.

    Later steps then read rows that no longer depend on any executor, so the files
    shuffled for them are removed at once.
    """
    spark, folders = df.sparkSession, _passing.get()
    path = fresh_dir(spark, purpose)
    if folders := folders[:-1] if lasting else folders:
        path = f"{folders[-1]}/{path.rsplit('/', 1)[1]}"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
