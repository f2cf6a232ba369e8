"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator takes a DataFrame and reads only its integer `doc_id` and `text` columns.
Nothing else in the library depends on this package.
"""
