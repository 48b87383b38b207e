"""DataFrame transformations: plain functions that take DataFrames and return a DataFrame."""
