"""Operators that turn a crawled corpus into training data for language models.

Each module holds one operator on DataFrames; `queries` has one job per operator
that reads its table from a folder.
"""
