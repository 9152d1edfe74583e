"""Build the models: validate the source, publish the staging view and rebuild both marts."""

import logging
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import as_utc, now
from tickloom.functions.columns import aliased_columns
from tickloom.functions.status import Thresholds
from tickloom.operators.bars import hourly_prices
from tickloom.operators.mart_checks import mart_report
from tickloom.operators.quality import hourly_spans, quality_report
from tickloom.operators.staging import (
    LOOKBACK,
    STAGED_COLUMNS,
    not_null_report,
    stage_ticks,
    within_lookback,
)
from tickloom.sources.database import TickDatabase
from tickloom.sources.files import get_partition_versions, read_ticks
from tickloom.sources.storage import checkpoint_dataframe
from tickloom.sources.tables import VersionedTable

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_stock_prices"
HOURLY_MART = "fct_hourly_prices"
QUALITY_MART = "fct_data_quality"

# The staging view including the id, which the marts use as a tiebreaker for equal timestamps.
KEYED_STAGING_VIEW = "stg_stock_prices_with_id"

KEEP_VERSIONS_SETTING = "spark.tickloom.keepMartVersions"


class Marts:
    """The models' output tables, stored under one directory.

    By default, each run deletes a mart's previous version. Set ``keep_versions`` or the session
    config to retain earlier versions for in-flight readers or for comparison.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        if keep_versions is None:
            keep_versions = int(spark.conf.get(KEEP_VERSIONS_SETTING, "0"))
        self.hourly = VersionedTable(
            spark, f"{path}/{HOURLY_MART}", "hour", keep_versions
        )
        self.quality = VersionedTable(
            spark, f"{path}/{QUALITY_MART}", None, keep_versions
        )
        self.quality_spans = VersionedTable(
            spark, f"{path}/quality_spans", "hour", keep_versions=0
        )


def build_metadata(
    as_of: datetime,
    lookback: timedelta,
    thresholds: Thresholds | None = None,
    versions: Mapping[str, str] | None = None,
) -> dict:
    """Return the build parameters and source partition versions needed by later refreshes."""
    end = as_utc(as_of)
    if versions is not None:
        first_day = str((end - lookback).date())
        versions = {
            day: v for day, v in versions.items() if first_day <= day <= str(date.max)
        }
    return {
        "as_of": str(end),
        "start": str(end - lookback),
        "thresholds": str(thresholds),
        "versions": versions,
    }


def open_source(
    spark: SparkSession, source: str | DataFrame
) -> tuple[DataFrame, dict | None]:
    """Return the source ticks and, for a date-partitioned path, the version of each partition."""
    if isinstance(source, DataFrame):
        return source, None
    ticks = read_ticks(spark, source)
    return ticks, get_partition_versions(ticks)


def check_source(ticks: DataFrame) -> DataFrame:
    """Run the not-null checks, log a warning for each that fails and return the report."""
    report = checkpoint_dataframe(not_null_report(ticks))
    for check in report.filter("failures > 0").collect():
        log.warning("%d stored ticks have no %s", check.failures, check.column_name)
    return report


def publish_staging(ticks: DataFrame) -> DataFrame:
    """Register the staging temp views and return the staged ticks, including their ids."""
    stage_ticks(ticks).createOrReplaceTempView(KEYED_STAGING_VIEW)
    staged = ticks.sparkSession.table(KEYED_STAGING_VIEW)
    staged.select(*STAGED_COLUMNS).createOrReplaceTempView(STAGING_VIEW)
    return staged


def _publish_view(table: VersionedTable, name: str) -> DataFrame:
    df = table.read()
    df.createOrReplaceTempView(name)
    return df


def publish_marts(marts: Marts) -> None:
    """Register the current version of each mart as a temp view."""
    _publish_view(marts.hourly, HOURLY_MART)
    _publish_view(marts.quality, QUALITY_MART)


def build_hourly_mart(
    staged: DataFrame,
    marts: Marts,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the hourly mart, register it as a temp view and return the stored rows."""
    metadata = build_metadata(as_of, lookback, versions=versions)
    marts.hourly.replace(hourly_prices(staged, as_of, lookback), notes=metadata)
    return _publish_view(marts.hourly, HOURLY_MART)


def build_quality_mart(
    staged: DataFrame,
    marts: Marts,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    thresholds: Thresholds = Thresholds(),
    versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the quality mart, register it as a temp view and return the stored rows.

    The underlying hourly spans are also stored, for use by later incremental refreshes.
    """
    spans = hourly_spans(within_lookback(staged, as_of, lookback), thresholds)
    marts.quality_spans.replace(
        spans, notes=build_metadata(as_of, lookback, thresholds, versions)
    )
    write_quality_report(marts, as_of, thresholds)
    return _publish_view(marts.quality, QUALITY_MART)


def write_quality_report(marts: Marts, as_of: datetime, thresholds: Thresholds) -> None:
    """Rebuild the quality mart from the stored spans if their version has changed."""
    metadata = {"spans": marts.quality_spans.version()}
    if marts.quality.notes() != metadata:
        report = quality_report(marts.quality_spans.read(), as_of, thresholds)
        marts.quality.replace(report, notes=metadata)


def build_models(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    thresholds: Thresholds = Thresholds(),
) -> Marts:
    """Build all three models from a tick DataFrame or path. ``as_of`` defaults to now."""
    as_of = as_of or now()
    marts = Marts(spark, target)
    ticks, versions = open_source(spark, source)
    staged = publish_staging(ticks)
    build_hourly_mart(staged, marts, as_of, lookback, versions)
    build_quality_mart(staged, marts, as_of, lookback, thresholds, versions)
    return marts


def build_models_from_database(
    database: TickDatabase,
    target: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    thresholds: Thresholds = Thresholds(),
) -> Marts:
    """Validate a relational tick table and build all three models directly from it."""
    ticks = database.read()
    check_source(ticks)
    return build_models(database.spark, ticks, target, as_of, lookback, thresholds)


def describe_models(spark: SparkSession) -> DataFrame:
    """Return the row, symbol and tick counts and the time range of each published model."""

    def describe(
        model: str, materialization: str, tick_count_expr: str, time_column: str
    ) -> DataFrame:
        return spark.table(model).agg(
            *aliased_columns(
                model=f"'{model}'",
                materialization=f"'{materialization}'",
                row_count="count(*)",
                symbol_count="count(DISTINCT symbol)",
                tick_count=f"coalesce(sum({tick_count_expr}), 0)",
                first_time=f"min({time_column})",
                last_time=f"max({time_column})",
            )
        )

    descriptions = [
        describe(STAGING_VIEW, "view", "1", "recorded_at"),
        describe(HOURLY_MART, "table", "update_count", "hour"),
        describe(QUALITY_MART, "table", "record_count", "date"),
    ]
    return reduce(DataFrame.unionByName, descriptions)


def check_marts(
    staged: DataFrame, marts: Marts, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Validate the stored marts, log a warning for each failed check and return the report."""
    ticks = within_lookback(staged, as_of, lookback)
    report = checkpoint_dataframe(
        mart_report(ticks, marts.hourly.read(), marts.quality.read())
    )
    for check in report.filter("failures > 0").collect():
        log.warning("%s failed %d times", check.check_name, check.failures)
    return report
