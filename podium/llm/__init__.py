"""Operators that prepare text, pages and vectors for language-model training.

Nothing else in the library imports this subpackage.
"""
