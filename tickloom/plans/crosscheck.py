"""DuckDB reference queries used to verify the results of the Spark plans.

Each query has its own file in ``sql/`` and is written for clarity rather than scale. A directive such
as ``-- uses: stage_ticks`` includes other files as CTEs under their own names, and
``-- uses: loaded_ticks as stored_ticks`` substitutes one for another in all later references.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Build a self-contained SQL statement over a dataset's tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    cte_definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _add_cte(ctes: dict[str, str], name: str, alias: str) -> None:
    if alias in ctes:
        return
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for directive in _USES_PATTERN.findall(sql):
        for entry in directive.split(", "):
            dependency, _, dependency_alias = entry.partition(" as ")
            _add_cte(ctes, dependency, dependency_alias or dependency)
    ctes[alias] = sql
