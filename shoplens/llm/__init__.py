"""Preparing text corpora for language-model training: quality rules, deduplication,
tokenizing, packing, classification and HTML extraction.

Every operator takes and returns DataFrames. Input columns are named by arguments
(``doc_id`` and ``text`` by default), other columns are ignored unless an operator
says that it keeps them. A NULL text counts as an empty one.
"""
