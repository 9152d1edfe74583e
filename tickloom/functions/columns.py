"""Helpers for naming SQL expressions with keyword arguments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def first_match(**conditions: str) -> str:
    """Build a CASE expression returning the name of the first true condition, or null if none match."""
    branches = " ".join(f"WHEN {sql} THEN '{name}'" for name, sql in conditions.items())
    return f"CASE {branches} END"


def explode_matches(rows: DataFrame, column: str, /, **conditions: str) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's name in ``column``."""
    match_exprs = ", ".join(
        f"if({sql}, '{name}', NULL)" for name, sql in conditions.items()
    )
    return extend(rows, **{column: f"explode(array({match_exprs}))"}).filter(
        f"{column} IS NOT NULL"
    )
