"""Column expressions. Each takes columns and returns a column; none runs Python per row."""
