"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each file contains one SELECT over the archive tables. A `-- needs: a, b` line declares
dependencies on other files, which the query reads as tables.
"""

import re
from importlib import resources

DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load a SQL file and return its statement with all dependencies resolved."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in (
            name
            for line in DEPENDENCY_PATTERN.findall(sql)
            for name in line.split(", ")
        ):
            if name not in ctes:
                add_dependencies(_read_sql_file(name))
                ctes[name] = _read_sql_file(name)

    add_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
