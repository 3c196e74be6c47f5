"""Reference SQL for each job's output under default settings, used for validation in DuckDB.

Each spec is named after its job and stored in the `sql` directory next to it. A spec reads the
input tables and any other specs declared in its `-- uses:` lines.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    return name in _find_sql_files()


def resolve_spec_statements(name: str) -> dict[str, str]:
    """Return the SQL of a spec and its transitive dependencies by name, in topological order."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    statements = {}
    for dependency in re.findall(r"\w+", " ".join(_DEPENDENCY_PATTERN.findall(sql))):
        statements.update(resolve_spec_statements(dependency))
    return {**statements, name: sql}


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for a spec, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_spec_statements(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
