"""Column expressions and per-document helpers."""
