"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the
query that applies it to the standard tables. Nothing outside this package
imports it.
"""
