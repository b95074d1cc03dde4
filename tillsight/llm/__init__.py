"""Operators that turn raw pages and documents into training data for language models.

Every operator takes and returns DataFrames and reads only its documented columns. `jobs` applies them to the
tables in a data directory.
"""
