"""Register tables in the catalog so that other sessions and SQL tools can query them."""

from pyspark.sql import SparkSession

from tickloom.jobs.models import HOURLY_MART, QUALITY_MART, STAGING_VIEW, Marts
from tickloom.operators.staging import IS_VALID, STAGED_COLUMNS
from tickloom.schemas import TICKS
from tickloom.sources.storage import Folder
from tickloom.sources.tables import VersionedTable

TICK_TABLE = "stock_prices"


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _current_version_query(table: VersionedTable, columns: list[str]) -> str:
    """Build a SQL query over the data directories of a table's current version."""
    select_list = ", ".join(map(_quote_identifier, columns))
    root = Folder(table.spark, table.path).uri()
    paths = [
        _quote_identifier("parquet", f"{root}/{directory}")
        for directory in table.live_folders()
    ]
    if paths:
        return " UNION ALL ".join(f"SELECT {select_list} FROM {path}" for path in paths)
    types = dict(table.read().dtypes)
    null_columns = ", ".join(
        f"CAST(NULL AS {types[name]}) AS {_quote_identifier(name)}" for name in columns
    )
    return f"SELECT {null_columns} LIMIT 0"


def _create_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS {query}")


def register_marts(spark: SparkSession, database: str, marts: Marts) -> None:
    """Register a view for each mart in ``database``, creating the database if needed.

    Each view is pinned to one version's files, so call this again after each build or refresh.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, table in ((HOURLY_MART, marts.hourly), (QUALITY_MART, marts.quality)):
        _create_view(
            spark, database, name, _current_version_query(table, table.read().columns)
        )


def register_models(
    spark: SparkSession, database: str, ticks_path: str, marts: Marts
) -> None:
    """Like :func:`register_marts`, but also register the tick table and the staging view."""
    register_marts(spark, database, marts)
    source = _quote_identifier(database, TICK_TABLE)
    directory = Folder(spark, ticks_path)
    compacted = VersionedTable(spark, ticks_path)
    uri = directory.uri()
    if compacted.exists():
        _create_view(
            spark, database, TICK_TABLE, _current_version_query(compacted, TICKS.names)
        )
    elif set(directory.partition_columns()) & set(TICKS.names):
        casts = ", ".join(
            f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}" for f in TICKS
        )
        _create_view(
            spark,
            database,
            TICK_TABLE,
            f"SELECT {casts} FROM {_quote_identifier('parquet', uri)}",
        )
    elif spark.catalog.tableExists(source):
        spark.catalog.refreshTable(source)
    else:
        spark.catalog.createTable(
            source, uri, "parquet", TICKS, recursiveFileLookup="true"
        )

    columns = ", ".join(f"{sql} AS {name}" for name, sql in STAGED_COLUMNS.items())
    _create_view(
        spark,
        database,
        STAGING_VIEW,
        f"SELECT {columns} FROM {source} WHERE {IS_VALID}",
    )
