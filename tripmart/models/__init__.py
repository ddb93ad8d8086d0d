"""Warehouse models, each a function that takes DataFrames and returns a DataFrame."""
