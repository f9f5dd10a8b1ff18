"""Reference SQL implementations of the jobs, in the DuckDB dialect.

The queries implement the business rules directly, without optimizing for scale, and serve as an independent check on
the Spark jobs. Each file declares its dependencies in a comment such as ``-- uses: facts``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_standalone_sql(name: str) -> str:
    """Build the query ``name`` with its dependencies inlined as CTEs. Source tables use their declared names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
