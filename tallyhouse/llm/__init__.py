"""Corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take and return DataFrames. Row-wise operators preserve every input row and its other
columns; an output column overwrites an input column of the same name. Unless documented
otherwise, null text is treated as an empty string and empty input produces an empty result.
"""
