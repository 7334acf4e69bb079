"""Column expressions: time parsing, number parsing, exact sums."""
