"""Dataset-agnostic table operators: plain functions that take DataFrames and return a DataFrame."""
