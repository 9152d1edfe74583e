"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    analytics,
    ingestion,
    live,
    models,
    monitoring,
    research,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (ingestion, models, upkeep, monitoring, analytics, live, research)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
