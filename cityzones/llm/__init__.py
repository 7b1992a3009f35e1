"""Preparation of training text: filters, deduplication, search, mixing and tokens.

Each module holds one operation on a table of documents, pages or vectors.
``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
