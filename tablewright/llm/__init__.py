"""Operators that turn raw text, web pages and chat logs into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator preserves
all input rows and columns and adds its output columns, overwriting existing columns with the same name.
"""
