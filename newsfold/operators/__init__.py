"""Operators: page extraction, story index, redirects, coverage, reports."""
