"""Tests for tables, topics, stream replay and the shared directory."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    utc_timestamp,
    make_dataframe,
    make_tick,
    values,
    write_dataset,
)
from tests.compare import assert_same_rows
from tickloom.schemas import TICKS
from tickloom.sources.files import read_files
from tickloom.sources.replay import replay_as_stream, replay_in_order
from tickloom.sources.storage import (
    Folder,
    CommitLog,
    generate_temp_path,
    get_shared_dir,
    write_parquet,
)
from tickloom.sources.tables import AppendTable, DateIndexedTable, VersionedTable
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.batches import for_each_batch


def make_failing_dataframe(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('bad'), id) AS id"
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    with pytest.raises(Exception, match="bad"):
        table.append(make_failing_dataframe(spark), "first")
    assert values(table.read(), "id") == []
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    table.append(spark.range(1), "second")
    assert values(table.read(), "id") == [0, 0, 1]


def test_date_indexed_table_lists_existing_batches_only_on_open(
    spark, tmp_path, monkeypatch
):
    def make_ticks_df(*id_time_pairs):
        return make_dataframe(
            spark, [make_tick(tick_id, "A", time, 1) for tick_id, time in id_time_pairs]
        )

    initial_table = DateIndexedTable(spark, tmp_path, TICKS, "timestamp")
    initial_table.append(
        make_ticks_df((1, "01-01 10:00"), (2, "01-02 10:00"), (3, None)), "first"
    )
    table = DateIndexedTable(spark, tmp_path, TICKS, "timestamp")
    glob_patterns = []
    original_glob = Folder._glob
    monkeypatch.setattr(
        Folder,
        "_glob",
        lambda *args: glob_patterns.append(args[1]) or original_glob(*args),
    )
    for _ in range(2):
        table.append(make_ticks_df((4, "01-02 11:00"), (5, "01-03 10:00")), "second")
    assert values(table.read(days=[date(2024, 1, 2), None]), "id") == [2, 3, 4]
    assert values(table.read(["second"]), "id") == [4, 5]
    assert values(table.read(days=[date(2024, 1, 9)]), "id") == []
    assert set(glob_patterns) == {"batch=second/trade_date=*"}


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), notes={"run": 1})
    snapshot_df = table.read()
    with pytest.raises(Exception, match="bad"):
        table.replace(make_failing_dataframe(spark), notes={"run": 2})
    assert table.notes() == {"run": 1}
    table.replace(snapshot_df.selectExpr("id + 5 AS id"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [5, 6])


def test_repeated_writes_keep_directory_count_bounded(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for i in range(20):
        table.replace(spark.range(i, i + 1, numPartitions=1))
    assert (
        len(list(tmp_path.glob("write=*"))) == 2
        and not (tmp_path / "_superseded").exists()
    )
    assert VersionedTable(spark, tmp_path).version() == 20


def test_files_from_another_run_are_archived_not_deleted(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path, keep_versions=0)
    table.replace(spark.range(2))
    monkeypatch.setattr("tickloom.sources.storage._MADE_IN_THIS_RUN", set())
    table.replace(spark.range(5, 6))
    assert values(spark.read.parquet(str(tmp_path)), "id") == [5]
    archived_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("_superseded/*/*.parquet")
    ]
    assert sum(archived_row_counts) == 2


@pytest.mark.parametrize(
    "columns", [["symbol"], ["trade_date"], ["trade_date", "symbol", "id"]]
)
def test_partitioned_table_reads_match_source_rows(spark, tmp_path, columns):
    rows = [
        make_tick(1, "007", "10:00", 1),
        make_tick(2, "a/b=c", "01-01 10:00", 2),
        make_tick(3, None, None, 3),
    ]
    source_df = make_dataframe(spark, rows)
    path = str(tmp_path / "ticks")
    batches = []
    source_df.selectExpr("*", "date(timestamp) AS trade_date").write.parquet(
        path, partitionBy=columns
    )
    assert_same_rows(read_files(spark, path, TICKS), source_df)
    stream = replay_as_stream(spark, path, TICKS)
    for_each_batch(
        stream, lambda b: batches.append(b.rows.toArrow()), tmp_path
    ).awaitTermination()
    assert_same_rows(pa.concat_tables(batches), source_df)


def test_upsert_and_replace_affect_only_target_date_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, split_by="timestamp")
    times = ["0001-01-01 00:00", "01-09 10:00", "10:00", None]
    table.replace(
        make_dataframe(
            spark, [make_tick(n, "A", time, 1) for n, time in enumerate(times)]
        )
    )
    table.upsert(
        make_dataframe(
            spark, [make_tick(2, "A", "11:00", 2), make_tick(4, "A", "12:00", 2)]
        ),
        ["id"],
    )
    table.replace(make_dataframe(spark, []), [date(2024, 1, 9)])
    assert values(table.read(), "id", "price") == [(0, 1), (2, 2), (3, 1), (4, 2)]
    assert table.days() == [date.min, date(2024, 1, 10)]
    with pytest.raises(ValueError, match="2024-01-10"):
        table.replace(
            make_dataframe(spark, [make_tick(5, "A", "10:00", 3)]), [date(2024, 1, 9)]
        )


def test_write_parquet_records_timestamp_statistics_and_restores_config(
    spark, tmp_path
):
    config_key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(config_key)
    write_parquet(
        spark.sql("SELECT current_timestamp() AS time"), str(tmp_path / "times")
    )
    (file,) = tmp_path.glob("times/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert spark.conf.get(config_key) == original_value


def test_commit_log_rejects_concurrent_writer(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    base_commit = commit_log.last()
    commit_log.follow(base_commit, writer="one")
    with pytest.raises(OSError, match="another writer"):
        commit_log.follow(base_commit, writer="two")
    assert commit_log.last()["writer"] == "one"


def test_temp_path_is_under_configured_checkpoint_dir(spark):
    assert generate_temp_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_parquet_topic_partitions_by_key_with_unique_offsets(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path), partitions=4)
    for label in ("a", "b", "a"):
        df = spark.range(0, 500, 1, 5).filter("id % 7 > 0 OR id < 100")
        messages = df.selectExpr(
            "binary(string(id % 20)) AS key", f"binary('{label}') AS value"
        )
        topic.send(messages, label)
    sent = values(topic.read(), "offset", "value", "key", "partition")
    assert len(sent) == len({offset for offset, *_ in sent}) == 2 * df.count()
    assert [row[1] for row in sent] == sorted(row[1] for row in sent)
    assert len({row[2:] for row in sent}) == 20
    assert {row[3] for row in sent} == {0, 1, 2, 3}


def test_replay_delivers_each_row_exactly_once_across_batches(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, stock_prices=[make_tick(n, "A", "10:00", 1) for n in range(10)]
    )
    stream = replay_as_stream(spark, f"{data_dir}/stock_prices.parquet", TICKS)
    batches = []
    query = for_each_batch(
        stream, lambda b: batches.append(values(b.rows, "id")), tmp_path / "c"
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(range(10))


def test_ordered_replay_preserves_sort_order_across_batches(spark, tmp_path):
    df = make_dataframe(
        spark,
        [make_tick(n * 37 % 100, "A", utc_timestamp("10:00"), 1) for n in range(100)],
    )
    batches = []

    def start_query(stream):
        return for_each_batch(
            stream, lambda b: batches.append(values(b.rows, "id")), tmp_path
        )

    replay_in_order(df, ["id"], start_query)
    assert len(batches) == 3
    assert sum(batches, []) == list(range(100))
