"""Preparing text corpora for language-model training.

Every module holds one operator on tables of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or raw web pages; ``queries`` applies each
of them to its whole table.
"""
