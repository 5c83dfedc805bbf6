"""Operators that turn crawled documents into training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them to whole tables.
Nothing else in the library depends on this package.
"""
