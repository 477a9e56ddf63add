"""Operators that prepare text corpora for training language models.

Each module holds one operator and its query over a folder of tables; the
rest of the library does not depend on this package.
"""
