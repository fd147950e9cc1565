"""Corpus preprocessing for language-model training: deduplication, filtering, tokenisation, sharding and web archives.

Operators take and return DataFrames. A corpus has an integer ``doc_id`` and a string ``text``; other
columns may have any name. Nothing else in the library depends on this package.
"""
