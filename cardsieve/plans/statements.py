"""Reference implementations of the jobs in DuckDB SQL over the input tables.

The files in ``sql/`` are written for clarity rather than speed, and share no code with the jobs; the tests
compare their results. A statement can select from another by name. Alternatively, ``${name}`` inlines the other
statement's SQL so that it can run against different inputs.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@cache
def names() -> frozenset[str]:
    return frozenset(path.stem for path in _SQL_DIR.glob("*.sql"))


def text(name: str) -> str:
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: text(match[1]), statement)


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", text(name))
        if table in names()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*resolve_dependencies(table), table)
        )
    )


def build_standalone_query(name: str) -> str:
    """Build a query that reads only the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{text(cte)})"
        for cte in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
