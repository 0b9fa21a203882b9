"""Operators that prepare text corpora and embeddings for training language models.

Each takes and returns DataFrames. Documents need a bigint ``doc_id`` and a string ``text``.
Nothing else in the library depends on this package. See its ``README.md`` for usage.
"""
