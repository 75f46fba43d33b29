"""Operators that prepare text, pages and vectors as training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing outside this subpackage imports it.
"""
