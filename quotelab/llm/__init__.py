"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with `doc_id` (an integer) and `text`. Other columns are ignored or passed through unchanged
unless documented, and an added column overwrites any input column of the same name. Empty input gives an empty result.
Texts are never truncated or split: each is processed in full, using memory proportional to its length.
"""
