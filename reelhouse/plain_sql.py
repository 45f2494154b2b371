"""Plain-SQL statements of what the queries return, for checking the DataFrame plans in another
engine (DuckDB) over the same landed tables, registered as views under their table names.

Each statement is a ``.sql`` file in a ``sql`` folder beside the code of its query, named for the
query. A file whose first line is ``-- star`` continues ``star_tables.sql``, the star written in
plain join-then-group SQL; it starts with ``SELECT`` or with further common table expressions
introduced by a comma.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_STAR = "star_tables"


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def names() -> list[str]:
    """Queries that have a plain-SQL statement."""
    return [n for n in _files() if n != _STAR]


def statement(name: str) -> str:
    """The full statement for query ``name``."""
    files = _files()
    text = files[name].read_text()
    first, _, rest = text.partition("\n")
    if first.strip() == "-- star":
        return files[_STAR].read_text().rstrip() + "\n" + rest
    return text


def star_prelude() -> str:
    """The star tables as common table expressions, for statements that continue them."""
    return _files()[_STAR].read_text().rstrip()
