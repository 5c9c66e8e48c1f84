"""Equivalent SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, over views named after the input tables (DuckDB dialect). A file can
use another query's SQL as ``{name}``. The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _raw() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    """Query name to self-contained SQL text."""
    raw = _raw()
    done: dict[str, str] = {}

    def expand(name: str) -> str:
        if name not in done:
            text = raw[name]
            for other in raw:
                token = "{" + other + "}"
                if token in text:
                    text = text.replace(token, expand(other))
            done[name] = text
        return done[name]

    return {name: expand(name) for name in raw}
