"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) or conversations, and the named
query that applies it to a whole table. Nothing else in the library imports
this subpackage.
"""
