"""Monitoring plans for the Kafka topic, its consumer groups and the stored tick data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.maintenance import store_tick_sketches
from tickloom.operators import (
    offsets,
    quality,
    sketches,
    spikes,
    timeliness,
    validation,
)
from tickloom.operators.messages import decode_messages
from tickloom.operators.publishing import audit_key_routing, schema_usage
from tickloom.operators.staging import within_lookback
from tickloom.plans.dataset import AS_OF, Dataset
from tickloom.schemas import WIRE_SCHEMAS
from tickloom.sources.storage import generate_temp_path


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    dataset = Dataset(spark, data_dir)
    return offsets.consumer_lag(
        dataset.read("tick_messages"), dataset.read("consumer_commits")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lag per consumer group to identify stalled or slow consumers."""
    dataset = Dataset(spark, data_dir)
    return offsets.consumer_lag_history(
        dataset.read("tick_messages"), dataset.read("consumer_commits")
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer offset rewinds and count the messages each one causes to be reprocessed."""
    dataset = Dataset(spark, data_dir)
    return offsets.commit_rewinds(
        dataset.read("consumer_commits"), dataset.read("tick_messages")
    )


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, offset gaps and key skew of each topic partition."""
    return offsets.partition_profile(Dataset(spark, data_dir).read("tick_messages"))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of each wire schema version, including decodable message counts."""
    messages = Dataset(spark, data_dir).read("tick_messages")
    return schema_usage(decode_messages(messages, WIRE_SCHEMAS))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per symbol, messages that may arrive out of order due to a wrong key or partition."""
    return audit_key_routing(
        decode_messages(Dataset(spark, data_dir).read("tick_messages"))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticks with an ingestion delay of more than one minute, per symbol and day."""
    return timeliness.late_arrivals(Dataset(spark, data_dir).staged())


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks a streaming window would drop at each of six watermark delays."""
    return timeliness.out_of_order_profile(Dataset(spark, data_dir).staged())


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with the time elapsed since the previous tick for its symbol."""
    return timeliness.tick_gaps(Dataset(spark, data_dir).staged())


def feed_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find periods in the last week with no ticks for any symbol."""
    return timeliness.feed_outages(
        within_lookback(Dataset(spark, data_dir).dated_staged(), as_of)
    )


def symbol_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's latest price and its status: fresh, stale or missing."""
    dataset = Dataset(spark, data_dir)
    return timeliness.symbol_freshness(
        dataset.staged(), dataset.read("symbol_lookup"), as_of
    )


def tick_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cross-field and symbol lookup checks, returning one row per tick and failed rule."""
    dataset = Dataset(spark, data_dir)
    return validation.find_consistency_failures(
        dataset.staged(), dataset.read("symbol_lookup")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price differs by more than 10% from the symbol's previous tick."""
    return spikes.price_spikes(Dataset(spark, data_dir).staged())


def spike_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track prices for an hour after each spike to distinguish transient from sustained moves."""
    return spikes.spike_aftermath(Dataset(spark, data_dir).staged())


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each symbol's daily median."""
    return validation.bad_prints(Dataset(spark, data_dir).staged())


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ticks with an unchanged price per symbol, which indicate a stuck feed."""
    return validation.frozen_prices(Dataset(spark, data_dir).staged())


def quote_tick_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quote with the latest stored price as of the quote time."""
    dataset = Dataset(spark, data_dir)
    return validation.quote_tick_deviation(dataset.read("raw_quotes"), dataset.staged())


def quality_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the data quality mart by day and report listed symbols with no ticks."""
    dataset = Dataset(spark, data_dir)
    report = quality.data_quality(dataset.dated_staged(), as_of)
    return quality.quality_dashboard(report, dataset.read("symbol_lookup"), as_of)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of ingestion delay per hour."""
    return sketches.delay_percentiles(Dataset(spark, data_dir).staged())


def approx_unique_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of loaded ticks from stored daily sketches."""
    sketch_table = store_tick_sketches(
        Dataset(spark, data_dir).staged(), generate_temp_path(spark, "sketches")
    )
    return sketches.unique_tick_estimates(sketch_table.read())
