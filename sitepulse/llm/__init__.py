"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. All of them read whole texts and return whole results.
Common rules: a null text counts as an empty one, repeated rows are treated
one by one, an empty table gives an empty result, and an input column whose
name equals that of an added column is replaced by it.
"""
