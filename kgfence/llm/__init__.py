"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames.  :mod:`.queries` applies them to the
tables of a corpus folder.  Nothing outside this package imports it.
"""
