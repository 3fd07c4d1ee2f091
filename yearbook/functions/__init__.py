"""Column expressions for parsing, formatting and classifying individual values."""
