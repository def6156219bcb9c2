"""Column expressions: JSON line decoding and report formatting."""
