"""Message topics backed by Kafka or emulated with a Parquet directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import extend
from tickloom.schemas import MESSAGES, TOPIC_NAME
from tickloom.sources.files import read_files, stream_files
from tickloom.sources.numbering import SequenceAllocator
from tickloom.sources.tables import AppendTable

# Kafka producer delivery settings.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "lz4",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "1000",
}

KAFKA_OFFSETS_PER_CORE = 500_000


class Topic(Protocol):
    """A partitioned log of keyed messages with the ``schemas.MESSAGES`` schema."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest message, with up to ``batch_size`` offsets or files per batch."""

    def send(self, messages: DataFrame, label: str) -> bool:
        """Publish ``key``, ``value`` and optional ``headers``; return False for a duplicate batch."""


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored as Parquet files. Sends are idempotent per label."""

    spark: SparkSession
    path: str
    name: str = TOPIC_NAME
    partitions: int = 12

    def read(self) -> DataFrame:
        return read_files(self.spark, self.path, MESSAGES)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        return stream_files(self.spark, self.path, MESSAGES, batch_size)

    def send(self, messages: DataFrame, label: str) -> bool:
        """Publish a batch, assigning partitions by key hash and offsets round-robin across tasks.

        There is no shuffle, so a hot key stays spread over all tasks. As with Spark's Kafka sink,
        order is preserved within a task and between batches. Offsets are unique but have gaps.
        """
        table = AppendTable(self.spark, self.path, MESSAGES)
        if table.has(label):
            return False
        routed_df = extend(
            messages.withColumn("topic", F.lit(self.name)),
            partition=f"pmod(xxhash64(key), {self.partitions})",
            timestamp="current_timestamp()",
        )
        with_offsets_df, reserve_offsets = SequenceAllocator(
            self.spark, f"{self.path}/_offsets"
        ).number(routed_df, "offset")
        table.append(with_offsets_df, label, reserve_offsets)
        return True


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka`` package.

    Spark's Kafka sink is not transactional, so delivery is at-least-once if a batch fails
    midway. ``options`` are passed to the connector unchanged.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def reader_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**options, **PRODUCER_OPTIONS, **self.options}

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self.connector, **self.reader_options()).to(
            MESSAGES
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        options = self.reader_options(batch_size or cores * KAFKA_OFFSETS_PER_CORE)
        return self.spark.readStream.load(format=self.connector, **options).to(MESSAGES)

    def send(self, messages: DataFrame, label: str) -> bool:
        messages.write.save(
            format=self.connector, mode="append", **self.writer_options()
        )
        return True


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port/name``, or a Parquet topic for any other address."""
    if not str(address).startswith("kafka://"):
        return ParquetTopic(spark, str(address))
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name or TOPIC_NAME)
