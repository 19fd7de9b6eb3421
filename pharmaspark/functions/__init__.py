"""Column expressions: NaN handling, header parsing, literal parsing and formatting."""
