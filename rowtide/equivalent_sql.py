"""DuckDB reference queries for the jobs, stored as `.sql` files next to the job code.

The queries document each job's output in SQL and provide the expected results for tests. A file
may start with `-- with: a, b` to include the queries in `a.sql` and `b.sql` as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_equivalent_sql(name: str) -> bool:
    return name in _load_statements()


def get_equivalent_sql(name: str) -> str:
    """Return the query in `name.sql` with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_includes(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_includes(name: str) -> list[str]:
    """Return the distinct dependencies of `name` in topological order, followed by `name`."""
    directives = _INCLUDE_PATTERN.findall(_load_statements()[name])
    includes = [dep.strip() for directive in directives for dep in directive.split(",")]
    return list(
        dict.fromkeys([*(n for dep in includes for n in _resolve_includes(dep)), name])
    )
