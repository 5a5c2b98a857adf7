"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface on DataFrames and,
at its end, the query that applies it to a folder of stored tables.  Nothing
outside this subpackage depends on it.
"""
