"""Operators for preparing language-model training text: each takes and returns DataFrames."""
