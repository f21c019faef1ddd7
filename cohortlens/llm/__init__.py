"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text`` and any further
columns) or a ``pages`` table. ``queries`` applies them to whole tables.
"""
