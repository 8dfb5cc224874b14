"""Reference SQL for validating the Spark jobs against a second engine (DuckDB).

Each package stores its queries in its ``sql`` folder, one file per result. A file declares its
dependencies in a ``-- uses:`` line and references them as tables.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and ML results have none."""
    return _locate(name) is not None


def sql_for(name: str) -> str:
    """Build a self-contained DuckDB query that computes ``name`` from the raw tables."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _locate(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)


def _collect_sql_dependencies(name: str, ctes: dict[str, str]) -> None:
    path = _locate(name)
    if path is None:
        raise KeyError(f"there is no SQL statement named {name!r}")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_DIRECTIVE.findall(sql):
        for dependency in line.split(", "):
            if dependency not in ctes:
                _collect_sql_dependencies(dependency, ctes)
    ctes[name] = sql
