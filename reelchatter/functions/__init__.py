"""Column expressions, plus the array helpers used by the Arrow UDFs."""
