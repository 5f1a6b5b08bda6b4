"""Column expressions for parsing, validating and aggregating values."""
