"""Batch jobs that take DataFrames, models and table names, and return the data they write."""
