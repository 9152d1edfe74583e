"""Publish quotes or stored history to a topic as encoded ticks keyed by symbol."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import extend, aliased_columns
from tickloom.operators.messages import WIRE_REJECT_RULES, encode_ticks, stored_to_wire
from tickloom.operators.quotes import QUOTE_REJECT_RULES, validate_quotes, to_wire_ticks
from tickloom.schemas import QUOTES, SYMBOLS
from tickloom.sources.counters import BatchCounters, Tally
from tickloom.sources.files import read_files, stream_files
from tickloom.sources.topics import Topic, open_topic
from tickloom.streaming.batches import MicroBatch, for_each_batch

PUBLISHED = "published"
OUTCOMES = (PUBLISHED, *QUOTE_REJECT_RULES)

# A republished message carries the ID of its source row in this header.
SOURCE_ID_EXPR = "bigint(string(map_from_entries(headers)['source_id']))"
_SOURCE_HEADER_EXPR = "array(struct('source_id' AS key, binary(string(id)) AS value))"


def _build_outcome_count_columns(reject_reasons: Iterable[str]) -> list[Column]:
    reject_counts = {
        reason: f"count_if(reject_reason = '{reason}')" for reason in reject_reasons
    }
    return aliased_columns(
        **{PUBLISHED: "count_if(reject_reason IS NULL)"}, **reject_counts
    )


def _counts_to_tallies(counts: dict[str, int]) -> list[Tally]:
    return [Tally(outcome, count) for outcome, count in counts.items() if count]


def open_publisher_counters(spark: SparkSession, checkpoint: str) -> BatchCounters:
    """Open the counters of published quotes and of rejected quotes by reason."""
    return BatchCounters(spark, f"{checkpoint}/counters")


def publish_quotes(
    quotes: DataFrame,
    symbols: DataFrame,
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich, encode and publish a stream of quotes. Rejected quotes are counted and dropped."""
    counters = open_publisher_counters(quotes.sparkSession, checkpoint)
    count_columns = _build_outcome_count_columns(QUOTE_REJECT_RULES)

    def publish_batch(batch: MicroBatch) -> None:
        if counters.has(batch.label):
            return
        observation = Observation()
        if topic.send(
            encode_ticks(
                to_wire_ticks(batch.rows.observe(observation, *count_columns))
            ),
            batch.label,
        ):
            counters.report(batch.label, _counts_to_tallies(observation.get))
        else:
            counters.report(
                batch.label,
                _counts_to_tallies(batch.rows.agg(*count_columns).first().asDict()),
            )

    return for_each_batch(
        validate_quotes(quotes, symbols), publish_batch, checkpoint, interval
    )


def publish(
    spark: SparkSession,
    source: str,
    lookup: str,
    target: str,
    checkpoint: str,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the quote files in ``source`` to the topic ``target``, ``batch_size`` at a time."""
    quotes = stream_files(spark, source, QUOTES, batch_size)
    symbols = read_files(spark, lookup, SYMBOLS)
    return publish_quotes(
        quotes, symbols, open_topic(spark, target), checkpoint, interval
    )


def republish_ticks(ticks: DataFrame, topic: Topic, label: str) -> dict[str, int]:
    """Republish stored ticks and return the published count and the reject counts by reason.

    Return an empty dict if the topic already has a batch with this ``label``.
    """
    observation = Observation()
    observed_ticks = stored_to_wire(ticks).observe(
        observation, *_build_outcome_count_columns(WIRE_REJECT_RULES)
    )
    valid_ticks = extend(
        observed_ticks.filter("reject_reason IS NULL"), headers=_SOURCE_HEADER_EXPR
    )
    return observation.get if topic.send(encode_ticks(valid_ticks), label) else {}
