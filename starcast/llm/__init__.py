"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow the same input rules: rows with a
null id are ignored, rows are deduplicated by id (keeping the maximum text), and other columns are never read,
regardless of their names. Empty input gives an empty result.
"""
