"""Relational operators with pandas-compatible null and order semantics."""
