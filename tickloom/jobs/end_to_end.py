"""End-to-end pipelines. Each run ingests new data and then updates the marts."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import now
from tickloom.functions.status import Thresholds
from tickloom.jobs.maintenance import compact_new_batches
from tickloom.jobs.models import (
    Marts,
    build_hourly_mart,
    build_models,
    check_source,
    publish_staging,
)
from tickloom.jobs.refresh import refresh_marts
from tickloom.operators.staging import LOOKBACK
from tickloom.sources.storage import Folder
from tickloom.sources.store import TickStore
from tickloom.sources.tables import VersionedTable
from tickloom.sources.topics import open_topic
from tickloom.streaming.loader import ingest, load_messages, take_over
from tickloom.streaming.publisher import publish


def _ingest_topic(
    spark: SparkSession, topic: str, target: str, batch_size: int | None
) -> DataFrame:
    ingest(
        spark, topic, target, f"{target}/checkpoints/loader", batch_size
    ).awaitTermination()
    return TickStore(spark, target).ticks.read()


def topic_to_hourly_mart(
    spark: SparkSession,
    topic: str,
    target: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    batch_size: int | None = None,
) -> DataFrame:
    """Ingest a topic into the tick table under ``target``, then build and return the hourly mart."""
    staged = publish_staging(_ingest_topic(spark, topic, target, batch_size))
    return build_hourly_mart(staged, Marts(spark, target), as_of or now(), lookback)


def quotes_to_marts(
    spark: SparkSession,
    quotes: str,
    lookup: str,
    target: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    thresholds: Thresholds = Thresholds(),
    topic: str | None = None,
) -> Marts:
    """Publish quotes, ingest and validate the ticks, and build the marts.

    ``topic`` defaults to a directory under ``target``.
    """
    if topic is None:
        topic = f"{target}/topic"
        Folder(spark, topic).create()
    publish(
        spark, quotes, lookup, topic, f"{target}/checkpoints/publisher"
    ).awaitTermination()
    ticks = _ingest_topic(spark, topic, target, batch_size=None)
    check_source(ticks)
    return build_models(spark, ticks, target, as_of, lookback, thresholds)


@dataclass(frozen=True)
class IncrementalPipeline:
    """Scheduled pipeline: load pending messages, compact them into the history, refresh the marts.

    ``store``, ``history`` (the compacted table) and ``marts`` are directory paths. If ``commits``
    is given, the first run resumes from the previous loader's committed offsets. Each stage can
    also run independently, in any order.
    """

    spark: SparkSession
    topic: str
    store: str
    history: str
    marts: str
    commits: DataFrame | None = None

    def run(
        self, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
    ) -> Marts:
        """Run all three stages. With no new messages and the same ``as_of``, nothing is rewritten."""
        self.load()
        self.fold()
        return self.refresh(as_of, lookback)

    def load(self, processed_at: datetime | None = None) -> None:
        """Load all pending messages into the store, avoiding id collisions with the history."""
        store = TickStore(self.spark, self.store)
        history = VersionedTable(self.spark, self.history)
        if history.exists():
            store.ids.start_clear_of(history.read().select("id"))
        messages = open_topic(self.spark, self.topic).stream()
        checkpoint = f"{self.store}/checkpoints/loader"
        if self.commits is None:
            query = load_messages(
                messages, store, checkpoint, processed_at=processed_at
            )
        else:
            query = take_over(
                messages, self.commits, store, checkpoint, processed_at=processed_at
            )
        query.awaitTermination()

    def fold(self) -> None:
        """Compact the store's new batches into the history table."""
        compact_new_batches(TickStore(self.spark, self.store).ticks, self.history)

    def refresh(
        self, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
    ) -> Marts:
        """Incrementally refresh both marts from the history table."""
        return refresh_marts(self.spark, self.history, self.marts, as_of, lookback)
