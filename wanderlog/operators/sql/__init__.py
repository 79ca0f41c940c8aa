"""DuckDB SQL restating what some queries return, used to test them.

Each ``<query>.sql`` file holds one query over the stored tables, registered
as views under their own names. A first line ``-- uses: _a _b`` prepends the
common table expressions of the files ``_a.sql`` and ``_b.sql``.
"""

from __future__ import annotations

from importlib import resources

_HERE = resources.files(__name__)


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete SQL of query ``name``."""
    return with_prefixes(_text(name))


def with_prefixes(text: str) -> str:
    """SQL with the common table expressions that its first line names."""
    lines = text.splitlines()
    if not lines or not lines[0].startswith("-- uses:"):
        return "\n".join(lines)
    parts = lines[0].removeprefix("-- uses:").split()
    ctes = [
        "\n".join(line for line in _text(p).splitlines() if not line.startswith("--")).strip()
        for p in parts
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + "\n".join(lines[1:])


def queries_with_sql() -> list[str]:
    return sorted(p.name[:-4] for p in _HERE.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
