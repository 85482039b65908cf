"""The extracts and reports, as functions from DataFrames to a lazy DataFrame."""
