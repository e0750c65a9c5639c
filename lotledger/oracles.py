"""SQL statements of what queries return, kept beside the code as ``.sql`` files.

Each ``<name>.sql`` file next to an operator or report module states, in
DuckDB SQL over views named like the six tables, the result of the query
of that name with its default parameters. They are independent
restatements used to test the DataFrame code.

A statement may build on another one by writing ``{{other_name}}`` where
a table would stand; it is replaced by the other statement in
parentheses, so roll-ups over a report restate only their own step.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_PACKAGES = ("lotledger.operators", "lotledger.plans", "lotledger.sources")


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _stored() -> dict[str, str]:
    found: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def _expand(name: str, stored: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"statement {name} includes itself: {' -> '.join((*seen, name))}")

    def included(match: re.Match) -> str:
        return "(\n" + _expand(match.group(1), stored, (*seen, name)).rstrip().rstrip(";") + "\n)"

    return _INCLUDE.sub(included, stored[name])


def all_sql() -> dict[str, str]:
    """Every stored statement by query name, with inclusions expanded."""
    stored = _stored()
    return {name: _expand(name, stored) for name in sorted(stored)}


def sql_for(name: str) -> str:
    """The stored statement of query ``name``."""
    return all_sql()[name]
