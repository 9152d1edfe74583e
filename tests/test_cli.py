"""Test the CLI commands end to end, in the order an operator would run them."""

import json

import pytest

from tests.builders import (
    utc_timestamp,
    make_dataframe,
    make_message,
    make_payload,
    values,
    write_dataset,
)
from tickloom.cli import main
from tickloom.jobs.models import Marts
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import MESSAGES, parse_wire_schema
from tickloom.sources.topics import ParquetTopic

SHORT_RECORD = {
    "type": "record",
    "name": "Tick",
    "fields": [
        {"name": "symbol", "type": "string"},
        {
            "name": "timestamp",
            "type": {"type": "long", "logicalType": "timestamp-millis"},
        },
        {"name": "price", "type": "double"},
        {"name": "volume", "type": "long"},
        {"name": "change", "type": "double"},
        {"name": "change_percent", "type": "double"},
        {"name": "open", "type": ["null", "double"]},
    ],
}


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


def test_end_to_end_from_quotes_to_refreshed_marts(spark, tmp_path):
    quote = {
        "symbol": "AAA",
        "quoted_at": utc_timestamp("10:00"),
        "price": 101.0,
        "volume": 1,
    }
    listing = {"symbol": "AAA", "prev_close": 100.0}
    data_dir = write_dataset(
        tmp_path / "data", raw_quotes=[quote], symbol_lookup=[listing]
    )
    inputs = {
        "quotes": f"{data_dir}/raw_quotes.parquet",
        "symbols": f"{data_dir}/symbol_lookup.parquet",
    }
    topic, store, ticks, marts = (
        tmp_path / name for name in ("topic", "store", "ticks", "marts")
    )

    run("publish", **inputs, topic=topic, checkpoint=tmp_path / "publisher")
    new_schema_df = make_dataframe(
        spark, [make_message(0, make_payload(time="10:30", schema_id=42))], MESSAGES
    )
    ParquetTopic(spark, topic).send(new_schema_df, "newer")
    run("ingest", topic=topic, store=store, checkpoint=tmp_path / "loader")
    run("compact", store=store, target=ticks)
    run("build-models", ticks=ticks, marts=marts, as_of="2024-01-10 12:00")
    assert values(Marts(spark, marts).hourly.read(), "update_count") == [1]

    (tmp_path / "tick.avsc").write_text(json.dumps(SHORT_RECORD))
    run("redrive", store=store, schema=f"42={tmp_path / 'tick.avsc'}")
    backfill_df = make_dataframe(
        spark, [make_message(0, make_payload(time="10:45"))], MESSAGES
    )
    ParquetTopic(spark, topic).send(backfill_df, "lost")
    run("backfill", topic=topic, store=store)
    run("compact", store=store, target=ticks)
    run(
        "refresh-marts",
        ticks=ticks,
        marts=marts,
        as_of="2024-01-10 13:00",
        database="desk",
    )
    assert values(spark.table("desk.fct_hourly_prices"), "update_count") == [3]
    assert values(spark.table("desk.fct_data_quality"), "max_gap_minutes") == [30]


def test_lists_queries_and_saves_results(spark, sample_data, tmp_path, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run(
        "query",
        "preview_ticks",
        data=sample_data / "sf0.001",
        output=tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


@pytest.mark.parametrize("kind", ["boolean", ["double", "null"], {"type": "array"}])
def test_rejects_unsupported_avro_field_types(kind):
    with pytest.raises(ValueError, match="unsupported"):
        parse_wire_schema(json.dumps({"fields": [{"name": "odd", "type": kind}]}))
