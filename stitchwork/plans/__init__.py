"""Report and job plans over the factory tables.

Some queries have a plain-SQL statement of their result (``<query>.sql`` beside the module that
computes it), written for DuckDB over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The SQL statement of a query's result, or None when the query has none."""
    for folder in (_HERE, _HERE / "commands"):
        f = folder / f"{name}.sql"
        if f.exists():
            return f.read_text()
    return None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in (_HERE, _HERE / "commands") for p in folder.glob("*.sql"))
