"""Column expressions: each takes columns and gives a column, with built-in functions only."""
