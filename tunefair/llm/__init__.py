"""Operators for preparing large text corpora as training data.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to the ``documents``, ``pages`` and ``labels`` tables.
"""
