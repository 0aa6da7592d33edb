"""Operators that turn web pages and documents into training data for language models.

Each operator reads only the columns it requires, so extra columns cannot cause name collisions. Nothing else in
the library depends on this package.
"""
