"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or embeddings: quality rules, a
quality classifier, near-duplicate linking, secret and license scans, token files, packing,
language-model scoring, exact vector search and sentence-piece encoding. ``jobs`` applies them
to the tables of a folder.
"""
