"""Check that catalog queries return the same results as their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_dataset
from tests.compare import assert_same_rows, expected_result
from tests.hostile import write_adversarial_dataset
from tickloom.operators.series import SMALL_GROUP_ROWS, SMALL_GROUP_SETTING
from tickloom.plans.catalog import QUERIES
from tickloom.plans.crosscheck import has_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# These depend on tick order, which is hardest to preserve when many ticks share a timestamp.
ORDERED_QUERIES = [
    "bad_prints",
    "frozen_prices",
    "max_drawdown",
    "out_of_order_profile",
    "price_move_events",
    "price_spikes",
    "quote_tick_deviation",
    "running_day_stats",
    "smoothed_tick_prices",
    "spike_aftermath",
    "tick_gaps",
    "trailing_tick_stats",
    "weighted_hourly_prices",
]

CASES = [
    (dataset, name)
    for dataset in ("sample", "hostile", "empty")
    for name in QUERIES_WITH_SQL
]
CASES += [
    (dataset, name) for dataset in ("crowded", "unsliced") for name in ORDERED_QUERIES
]


@pytest.fixture(scope="module")
def datasets(tmp_path_factory, sample_data):
    base_dir = tmp_path_factory.mktemp("datasets")
    return {
        "sample": str(sample_data / "sf0.01"),
        "hostile": write_adversarial_dataset(base_dir / "hostile", seed=1),
        "crowded": write_adversarial_dataset(
            base_dir / "crowded", seed=2, crowded_share=0.35
        ),
        "unsliced": write_adversarial_dataset(base_dir / "unsliced", seed=3),
        "empty": write_dataset(base_dir / "empty"),
    }


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(dataset, name):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        if dataset == "unsliced":
            session.conf.set(SMALL_GROUP_SETTING, SMALL_GROUP_ROWS)
        return QUERIES[name](session, datasets[dataset]).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query_matches_reference_sql(results, datasets, dataset, name):
    assert_same_rows(
        results[dataset, name].result(), expected_result(name, datasets[dataset])
    )
