"""Reference SQL (DuckDB dialect) stating what some queries return, used as test oracles."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` shipped with the library."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
