"""Corpus preparation on Spark: tokens, filters, searches and duplicate removal.

Every operator takes DataFrames and returns a DataFrame. Columns beyond the
ones an operator names are ignored, so extra columns may have any name.
"""
