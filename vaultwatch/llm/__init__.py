"""Preparation of text corpora for training language models.

Operators take and return DataFrames; :mod:`vaultwatch.llm.jobs` applies them to a
folder of tables.  Words are everywhere runs of characters other than space and the
control characters tab to carriage return.
"""
