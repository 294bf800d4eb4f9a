"""Preparation of text corpora, embeddings and chats for model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions that
name their columns as parameters, and the thin query that runs it over a
folder of Parquet tables (``documents``, ``embeddings``, ``conversations``,
``labels``).
"""
