"""Operators for preparing language-model training data.

Nothing else in the library imports this subpackage. Each module holds one
operator with its own interface, and a query function of
``(spark, folder)`` that applies it to the tables of that folder.
"""
