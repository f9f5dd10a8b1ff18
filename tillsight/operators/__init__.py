"""Transformations from DataFrames to DataFrames, free of any knowledge of where tables are stored."""
