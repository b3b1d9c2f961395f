"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames (documents, embeddings,
messages). Nothing outside this package imports it.
"""
