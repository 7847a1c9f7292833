"""Reference SQL texts kept beside the jobs they describe.

Each ``.sql`` file states, in plain SQL over the source tables registered as
views under their table names, what one job returns.  The test suite runs them
in DuckDB and compares the results with the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (
    Path(__file__).parent / "plans" / "sql",
    Path(__file__).parent / "operators" / "sql",
)


def reference_sql(name: str) -> str:
    """The text of the reference SQL file ``name`` (without ``.sql``)."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS if folder.exists() for p in folder.glob("*.sql"))
