"""Operators that prepare text for training language models.

They read the ``doc_id`` and ``text`` columns and treat null text as an empty string. Nothing else
in the library depends on this package.
"""
