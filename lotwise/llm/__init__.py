"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignores extra columns
regardless of their names. Documents are identified by the composite key of id and text, so rows
with a duplicate or null id are still evaluated on their own text. The rest of the library does not
depend on this package.
"""
