"""Preparation of text corpora for training language models.

Each module holds one operator and the job that applies it to stored tables.
Nothing else in the library depends on this package.
"""
