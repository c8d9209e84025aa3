"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and, beside it, the job that applies it to a folder's
tables. Nothing outside this package imports it.
"""
