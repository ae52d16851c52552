"""Preparing text for language-model training: scoring, cleaning, deduplicating and packing documents.

Every operator takes DataFrames and returns a DataFrame.  Columns it does not
name are ignored, so tables with further columns, whatever they are called,
can be passed as they are.
"""
