"""Column expressions: extraction, parsing, lookups and formatting."""
