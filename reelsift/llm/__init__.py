"""Operators that turn raw web pages, text and embeddings into training data for language models.

Nothing else in the library depends on this package. ``queries`` runs each operator on a directory of
tables, and ``corpus_pipeline.py`` in the repository root chains four of them.
"""
