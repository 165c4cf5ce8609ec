"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``corpus`` applies them to the
tables of a data folder.  Nothing outside this package imports it.
"""
