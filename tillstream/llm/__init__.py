"""Corpus preparation for language-model training: cleaning, deduplication, scanning, search and packing.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as an
empty string, and empty input produces empty output. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""
