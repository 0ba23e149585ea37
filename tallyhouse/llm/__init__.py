"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns and ignores other columns unless noted.
``jobs`` runs them on stored tables. Nothing else in the library depends on this package.
"""
