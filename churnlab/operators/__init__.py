"""Analytic stages. Each is a function from DataFrames to a DataFrame."""
