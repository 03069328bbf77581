"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames.  ``jobs`` applies each
of them to the tables of a folder.
"""
