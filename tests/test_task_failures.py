"""Tests that task failures and retries do not affect results."""

from pyspark import TaskContext

from tests.builders import values
from tickloom.operators.messages import decode_messages
from tickloom.plans.dataset import Dataset
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.publisher import SOURCE_ID_EXPR, republish_ticks


def with_task_failures(df):
    """Wrap ``df`` so that each task's first attempt fails after yielding all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def test_publishing_counts_and_sends_each_tick_once(spark, sample_data, tmp_path):
    ticks = Dataset(spark, sample_data / "sf0.01").read("stock_prices")
    topic = ParquetTopic(spark, tmp_path)
    outcome_counts = republish_ticks(with_task_failures(ticks), topic, "history")
    ids, offsets = zip(*values(topic.read(), SOURCE_ID_EXPR, "offset"))
    assert sum(outcome_counts.values()) == ticks.count()
    assert len(ids) == len(set(ids)) == len(set(offsets)) == outcome_counts["published"]
