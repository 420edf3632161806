"""SQL statements of what the queries return, for checking them against DuckDB.

Each ``<name>.sql`` file sits in a ``sql`` folder beside the code of query
``name`` and reads the source tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = ("plans/sql", "sources/sql", "streaming/sql")


def oracle_queries() -> dict[str, str]:
    """All SQL statements by query name."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_HERE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
