"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text`` columns, and always
process the full text. Nothing outside this subpackage depends on it.
"""
