"""Test the Kafka topic using a fake data source that has the connector's schema and records options."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import make_dataframe, make_payload, make_tick, values
from tickloom.sources.topics import open_topic
from tickloom.streaming.publisher import republish_ticks


@pytest.fixture
def topic(spark, tmp_path):
    records = [(b"AAA", make_payload(), "prices", 3, 7, datetime(2024, 1, 10), 0, None)]

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(records[start["read"] :]), {"read": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["read"] : end["read"]])

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                (tmp_path / row.key.decode()).write_bytes(row.value)
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int,"
                " headers array<struct<key: string, value: binary>>"
            )

        def simpleStreamReader(self, schema):
            (tmp_path / "options.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            (tmp_path / "options.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaWriter()

    spark.dataSource.register(StandIn)
    return replace(
        open_topic(spark, "kafka://one:9092,two:9092/prices"), connector="StandIn"
    )


def read_recorded_options(directory: Path) -> dict:
    return json.loads((directory / "options.json").read_text())


def test_ticks_are_published_by_key_with_acks_all(spark, tmp_path, topic):
    ticks = [make_tick(1, "AAA", "10:00", 100, volume=1, change=0, change_percent=0)]
    outcomes = republish_ticks(
        make_dataframe(spark, [*ticks, make_tick(2, "BBB", "10:00", 1)]),
        topic,
        "history",
    )
    assert (outcomes["published"], outcomes["missing_volume"]) == (1, 1)
    assert (tmp_path / "AAA").read_bytes() == make_payload()
    expected = {
        "topic": "prices",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    assert expected.items() <= read_recorded_options(tmp_path).items()
