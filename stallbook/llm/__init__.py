"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators read only the `doc_id` (integer) and `text` columns,
so additional columns may have any name. Filters preserve the input columns.
"""
