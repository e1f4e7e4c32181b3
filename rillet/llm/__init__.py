"""Operators that turn a raw corpus into training data for language models.

Each module holds one operator and works on a documents table
(``doc_id, text, lang, source, ...``) or an embeddings table of any size.
Columns that an operator does not name are ignored unless it returns whole
documents, so extra columns cannot clash with its own.
"""
