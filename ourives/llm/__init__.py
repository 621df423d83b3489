"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Nothing else in the library
imports this package. See README.md in this folder.
"""
