"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

The statements are in the `sql` folder next to each query's code, and the tests compare the two.
A first line `-- uses: a, b` declares other statements that are read as tables. Timestamps are UTC.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.*)", statement)
    direct_deps = header[1].split(", ") if header else []
    names = [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_load_statements()[dep]), dep)
    ]
    return list(dict.fromkeys(names))


def inline_dependencies(statement: str) -> str:
    """Return `statement` as one query over the export's tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def plain_sql(name: str) -> str:
    """Return the named statement with its dependencies inlined, ready to run."""
    return inline_dependencies(_load_statements()[name])
