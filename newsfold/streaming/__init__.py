"""Streaming forms of the daily job and running reports."""
