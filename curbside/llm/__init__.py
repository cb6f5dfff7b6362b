"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents or web pages and the
job that applies it to a whole folder of tables. Nothing else in the library
depends on this subpackage.
"""
