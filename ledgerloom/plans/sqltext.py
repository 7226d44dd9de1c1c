"""DuckDB SQL that states what some jobs return, used to test the Spark jobs.

Each `sql/<name>.sql` file computes the same rows as the job of that name,
reading the source tables as views named after them.  A line `@@piece@@`
stands for the shared piece `sql/piece.part.sql` (the bucketed rates, the
filled rate grid, ...), so each file expands to one standalone query.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_PIECE = re.compile(r"@@([a-z_]+)@@")


def sql_text(name: str) -> str:
    """The standalone SQL of `name`, with shared pieces expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    for _ in range(5):
        expanded = _PIECE.sub(lambda m: _piece(m.group(1)), text)
        if expanded == text:
            break
        text = expanded
    return text


def _piece(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.part.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def available() -> list[str]:
    """Names of every job that has a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.endswith(".part.sql"))
