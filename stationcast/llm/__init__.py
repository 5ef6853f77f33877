"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library imports this package. `queries` applies each operator to a directory of tables.
See `README.md` in this package for an overview.
"""
