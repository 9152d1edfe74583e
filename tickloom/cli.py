"""The command line: ``python -m tickloom <command>``, or this file under ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.clock import DAY, now
from tickloom.jobs import maintenance, models, refresh
from tickloom.jobs.end_to_end import IncrementalPipeline
from tickloom.jobs.metastore import register_marts, register_models
from tickloom.operators.staging import LOOKBACK
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import CURRENT_SCHEMAS, WIRE_SCHEMAS, parse_wire_schema
from tickloom.session import build_session
from tickloom.sources.database import TickDatabase
from tickloom.sources.store import TickStore
from tickloom.sources.topics import open_topic
from tickloom.streaming import loader, publisher
from tickloom.streaming.batches import run_with_restarts

_TOPIC_HELP = "a folder, or kafka://host:port/name"
_STORE_HELP = "folder of the tick store"
_TICKS_HELP = "the tick table: a folder, or a JDBC URL"
_COMPACTED_HELP = "folder of the compacted table"
_MARTS_HELP = "folder of the marts"


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a folder of quote files to a topic."""
    options = (args.checkpoint, args.batch_size, args.interval)
    start = partial(
        publisher.publish, spark, args.quotes, args.symbols, args.topic, *options
    )
    run_with_restarts(start, args.restarts)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a topic into a tick store, or its ticks into a relational table."""
    messages = open_topic(spark, args.topic).stream(args.batch_size)
    load = partial(loader.load_messages, messages)
    if args.jdbc:
        load = partial(
            loader.load_database, messages, _open_database(spark, args.jdbc, args)
        )
    options = (args.checkpoint, args.interval, CURRENT_SCHEMAS | dict(args.schema))
    run_with_restarts(
        partial(load, TickStore(spark, args.store), *options), args.restarts
    )


def build_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the tick table, rebuild both marts and test them."""
    source = _resolve_source(spark, args)
    lookback = args.lookback_days * DAY
    ticks, _ = models.open_source(spark, source)
    models.check_source(ticks)
    marts = models.build_models(spark, source, args.marts, args.as_of, lookback)
    models.check_marts(
        spark.table(models.KEYED_STAGING_VIEW), marts, args.as_of, lookback
    )
    _register_in_metastore(spark, args, marts)


def refresh_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give both marts the ticks that they lack, and move their lookback."""
    source = _resolve_source(spark, args)
    lookback = args.lookback_days * DAY
    _register_in_metastore(
        spark,
        args,
        refresh.refresh_marts(spark, source, args.marts, args.as_of, lookback),
    )


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a topic's pending messages, fold them into the compacted table and refresh the marts."""
    job = IncrementalPipeline(spark, args.topic, args.store, args.ticks, args.marts)
    _register_in_metastore(spark, args, job.run(args.as_of, args.lookback_days * DAY))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a tick store's new batches into a table that is laid out for lookups."""
    maintenance.compact_new_batches(TickStore(spark, args.store).ticks, args.target)


def redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the dead letters whose schema has become known."""
    store = TickStore(spark, args.store)
    maintenance.redrive_dead_letters(store, WIRE_SCHEMAS | dict(args.schema))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the ticks of a topic that a tick store lacks."""
    messages = open_topic(spark, args.topic).read()
    maintenance.backfill_ticks(messages, TickStore(spark, args.store).ticks)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    rows = QUERIES[args.name](spark, args.data)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _open_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> TickDatabase:
    text = (
        Path(args.jdbc_properties).read_text(encoding="utf-8")
        if args.jdbc_properties
        else ""
    )
    properties = dict(line.split("=", 1) for line in text.splitlines() if "=" in line)
    return TickDatabase(spark, url, args.table, properties)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> str | DataFrame:
    return (
        _open_database(spark, args.ticks, args).read()
        if _is_jdbc_url(args.ticks)
        else args.ticks
    )


def _is_jdbc_url(address: str) -> bool:
    return address.startswith("jdbc:")


def _register_in_metastore(
    spark: SparkSession, args: argparse.Namespace, marts: models.Marts
) -> None:
    if args.database and _is_jdbc_url(args.ticks):
        register_marts(spark, args.database, marts)
    elif args.database:
        register_models(spark, args.database, args.ticks, marts)


def _registered_schema(text: str) -> tuple[int, StructType]:
    number, _, path = text.partition("=")
    return int(number), parse_wire_schema(Path(path).read_text(encoding="utf-8"))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tickloom")
    commands = parser.add_subparsers(required=True, dest="command")

    def command(run: Callable, *shared: argparse.ArgumentParser, **paths: str):
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, parents=shared)
        options.set_defaults(run=run)
        for path, meaning in paths.items():
            options.add_argument(f"--{path}", required=True, help=meaning)
        return options

    streaming, decoding, modelling = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument(
        "--table", default="stock_prices", help="name of the relational tick table"
    )
    jdbc.add_argument(
        "--jdbc-properties", metavar="FILE", help="lines such as user=... for JDBC"
    )
    streaming.add_argument("--checkpoint", required=True, help="where progress is kept")
    streaming.add_argument(
        "--batch-size", type=int, help="files, or Kafka offsets, per batch"
    )
    streaming.add_argument(
        "--interval", help="such as '10 seconds'; without it, drain and stop"
    )
    streaming.add_argument(
        "--restarts", type=int, default=3, help="failures in a row to outlive"
    )
    decoding.add_argument(
        "--schema",
        type=_registered_schema,
        action="append",
        default=[],
        metavar="ID=FILE",
        help="a further Avro schema and its id",
    )
    modelling.add_argument(
        "--as-of", type=datetime.fromisoformat, default=now(), help="in UTC"
    )
    modelling.add_argument("--lookback-days", type=float, default=LOOKBACK / DAY)
    modelling.add_argument(
        "--database", help="catalog database in which to register the models"
    )

    command(
        publish,
        streaming,
        quotes="folder of quotes",
        symbols="the symbol list",
        topic=_TOPIC_HELP,
    )
    options = command(
        ingest, streaming, decoding, jdbc, topic=_TOPIC_HELP, store=_STORE_HELP
    )
    options.add_argument("--jdbc", metavar="URL", help="database that takes the ticks")
    command(build_models, modelling, jdbc, ticks=_TICKS_HELP, marts=_MARTS_HELP)
    command(refresh_marts, modelling, jdbc, ticks=_TICKS_HELP, marts=_MARTS_HELP)
    command(
        catch_up,
        modelling,
        topic=_TOPIC_HELP,
        store=_STORE_HELP,
        ticks=_COMPACTED_HELP,
        marts=_MARTS_HELP,
    )
    command(compact, store=_STORE_HELP, target=_COMPACTED_HELP)
    command(redrive, decoding, store=_STORE_HELP)
    command(backfill, topic=_TOPIC_HELP, store=_STORE_HELP)
    options = command(query, data="folder of the tables")
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    options.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name:28}{function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.run(build_session(), args)


if __name__ == "__main__":
    main()
