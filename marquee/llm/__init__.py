"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it to
a folder of tables (``documents``, ``pages``, ``embeddings``,
``conversations``).
"""
