"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source`` and others); ``jobs`` runs each over a data folder. The
rest of the library does not depend on this package.
"""
