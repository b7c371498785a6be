"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Every operator takes and returns DataFrames;
``queries`` applies each of them to a directory of tables.
"""
