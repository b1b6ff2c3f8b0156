"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text`. Operators read only their documented
columns, so other columns may have any name. Operators that filter documents preserve all columns.
Operators for pages, embeddings and conversations document their own input columns.
A *word* is a sequence of characters other than the space and U+0009 to U+000D.
"""
