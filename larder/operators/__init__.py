"""Transformations from DataFrames to DataFrames or models. None of them writes a table."""
