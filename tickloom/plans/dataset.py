"""Access to the input tables of the built-in queries."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators.bars import hourly_closes, hourly_prices
from tickloom.operators.staging import stage_ticks
from tickloom.operators.trends import hourly_returns
from tickloom.sources.files import read_files
from tickloom.sources.replay import (
    NUM_BATCHES,
    BatchedSource,
    prepare_batched_source,
    replay_as_stream,
)

# Default reporting timestamp, fixed so that query results are reproducible.
AS_OF = datetime(2024, 1, 30, 18, 30, tzinfo=timezone.utc)

TABLES = {
    "stock_prices": schemas.TICKS,
    "tick_messages": schemas.MESSAGES,
    "raw_quotes": schemas.QUOTES,
    "symbol_lookup": schemas.SYMBOLS,
    "consumer_commits": schemas.COMMITS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_files(self.spark, self.path(table), TABLES[table])

    def in_batches(self, table: str) -> BatchedSource:
        """Prepare a table as a file source that a stream can read in several micro-batches."""
        return prepare_batched_source(self.spark, self.path(table), TABLES[table])

    def stream(self, table: str, num_batches: int = NUM_BATCHES) -> DataFrame:
        """Replay a table as a stream."""
        return replay_as_stream(
            self.spark, self.path(table), TABLES[table], num_batches
        )

    def staged(self) -> DataFrame:
        """Return staged ticks for the full history."""
        return stage_ticks(self.read("stock_prices"))

    def dated_ticks(self) -> DataFrame:
        """Read the stored ticks, including ``trade_date`` if the table is partitioned by it."""
        return read_files(
            self.spark, self.path("stock_prices"), schemas.TICKS, with_day=True
        )

    def dated_staged(self) -> DataFrame:
        """Like :meth:`staged`, but keep ``trade_date`` so lookback filters can prune partitions."""
        return stage_ticks(self.dated_ticks())

    def bars(self, as_of: datetime) -> DataFrame:
        """Return hourly bars for the lookback period before ``as_of``."""
        return hourly_prices(self.dated_staged(), as_of)

    def returns(self) -> DataFrame:
        """Compute hourly log returns for the full history."""
        return hourly_returns(hourly_closes(self.staged()))
