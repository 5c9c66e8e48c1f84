"""Whole jobs composed from the operators: the daily build and its incremental forms."""
