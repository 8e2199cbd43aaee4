"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own interface over DataFrames or
columns; ``jobs`` applies them to the stored tables. Nothing outside this
package imports it.
"""
