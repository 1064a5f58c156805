"""Load the queries' reference SQL files. In a file, ``$name`` expands to the named statement."""

from __future__ import annotations

from pathlib import Path
from string import Template


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def get_statement(name: str) -> str:
    """Return a self-contained DuckDB query over views named after the tables."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{get_statement(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
