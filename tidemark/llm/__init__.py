"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and further
columns). Functions that end in ``_job`` read the tables of a folder and take (spark, tables_dir).
"""
