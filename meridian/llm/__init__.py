"""Preparation of text corpora for language-model training.

Operators over a table of documents (``doc_id``, ``text``, ``source``, ...) or of
chat turns.  Nothing else in the library imports this subpackage.
"""
