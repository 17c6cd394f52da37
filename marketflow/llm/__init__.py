"""Operators for preparing text and embeddings as language-model training data.

Each module holds one operator with a general interface (any table, any
column names) and, at its end, the job that applies it to a whole table of
a source folder.  No other part of the library imports this package.
"""
