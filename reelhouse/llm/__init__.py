"""Operators for preparing language-model training data: each one a function of DataFrames."""
