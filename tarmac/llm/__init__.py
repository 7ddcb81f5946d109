"""Operators that prepare text corpora for training language models.

Nothing else in the package imports this one.  Each module holds one operator;
:mod:`tarmac.llm.jobs` runs them over the tables of a data folder.
"""
