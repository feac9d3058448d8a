"""DuckDB SQL stating what the jobs return, used to test them.

Each ``<job>.sql`` file is one query over the raw tables, registered as views
under their table names.  Fragments shared by several queries (the parsing of a
log format) live in their own files and are pulled in with ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
FRAGMENTS = {"split_rules", "split_access", "split_visits", "split_roster", "split_words", "load_weblog", "timed_clicks"}


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _expand(text: str) -> str:
    def body(m):
        fragment = _read(m.group(1))
        return "\n".join(line for line in fragment.splitlines() if not line.startswith("--"))

    return _INCLUDE.sub(body, text)


def oracle_sql(name: str) -> str:
    """The DuckDB query for job ``name``."""
    return _expand(_read(name))


def oracle_queries() -> dict[str, str]:
    """Every job that has a DuckDB query, by name."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in FRAGMENTS)
    return {n: oracle_sql(n) for n in names}
