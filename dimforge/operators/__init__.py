"""DataFrame operators: each takes DataFrames (and rule values) and returns a
DataFrame, with column names and rules as parameters."""
