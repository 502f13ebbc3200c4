"""Operators for preparing text corpora: cleaning, deduplication, scoring and mixing.

Every operator takes and returns DataFrames.  :mod:`logweave.llm.queries` applies
them to the tables of a data folder.
"""
