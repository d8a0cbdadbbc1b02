"""DuckDB statements that state what some queries return.

Each statement is a ``.sql`` file beside this module, named for the query
it checks, written over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file present."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
