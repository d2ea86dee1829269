"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames. ``jobs`` applies every operator to a
table folder. The rest of the library does not use this subpackage.
"""
