"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.  `jobs` runs them over
a folder of tables.  The modules must be importable on the executors too.
"""
