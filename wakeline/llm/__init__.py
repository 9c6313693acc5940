"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, it preserves all input
rows and columns and adds its output columns, overwriting any with the same names. Empty input produces an empty
result.
"""
