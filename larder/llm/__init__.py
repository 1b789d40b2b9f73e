"""Operators that turn a raw corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in
the library imports this package, so it can be left out of an installation.
"""
