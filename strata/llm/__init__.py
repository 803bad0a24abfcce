"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. The package's ``README.md`` describes the
operators, and :mod:`strata.llm.queries` applies each one to a directory of stored tables.
"""
