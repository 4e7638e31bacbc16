"""DataFrame operators: each takes DataFrames and column lists, and returns a DataFrame."""
