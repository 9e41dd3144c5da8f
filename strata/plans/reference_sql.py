"""Reference SQL for checking queries against an independent engine.

Each ``sql/<name>.sql`` file states what one query returns, written against
the raw tables as views under their own names.  ``star_schema.sql`` restates
the cleaning and the star schema as common table expressions; a query's
file either starts with ``SELECT`` or continues that ``WITH`` list with
``, name AS (...)``.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("strata.plans") / "sql"
_PRELUDE = "star_schema"


def _read(name: str) -> str:
    lines = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _PRELUDE)


def reference_sql(name: str) -> str:
    """Complete SQL for one query: the shared prelude followed by its body."""
    return f"{_read(_PRELUDE)}\n{_read(name)}"
