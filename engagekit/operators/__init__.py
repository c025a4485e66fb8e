"""Analyses: each is a function from a loaded ``Network`` to a DataFrame."""
