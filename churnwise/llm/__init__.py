"""Preparation of text corpora for language-model training.

Each module holds one operation that takes and returns DataFrames, together with the job of
``(spark, tables_dir)`` that applies it to a whole table of documents, pages, conversations
or embeddings. Nothing else in the library imports this subpackage.
"""
