"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any further columns) or an ``embeddings`` table, with a thin job
of the form ``(spark, tables_dir)`` beside it.
"""
