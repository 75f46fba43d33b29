"""Ready-to-run jobs: each takes a session and a folder of Parquet tables.

Every job reads whole tables from ``tables_dir`` and returns one DataFrame;
jobs that change tables write the new versions below the session's shared
folder (``spark.checkpoint.dir``) and return the resulting table. Next to
the modules, ``<job>.sql`` files state in DuckDB SQL what some jobs return,
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement_for(name: str) -> str | None:
    """The DuckDB statement of what job ``name`` returns, if one is kept."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
