"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; :mod:`visitpay.llm.jobs` applies them to the tables of a data
folder.
"""
