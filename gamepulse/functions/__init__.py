"""Column expressions and the small HTML reader used by the page pass."""
