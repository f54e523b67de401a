"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators ignore all other
columns regardless of name, treat null text as an empty string, and return no rows for an empty
corpus. Only individual documents need to fit in task memory.
"""
