"""Test that every query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderstrata.operators.skew import MIN_SLICE_ROWS_SETTING
from orderstrata.queries.catalog import QUERIES, has_sql
from orderstrata.sources.keyed_table import MAX_CHANGE_FOLDERS_SETTING
from tests.awkward_shop import EdgeCaseShop, write_table
from tests.helpers import assert_matches_sql

EXACT_QUERIES = [name for name in QUERIES if has_sql(name)]

# Maps each streaming query to the number of writes, within one input batch, after which a crash is injected.
STREAMING_QUERIES = {
    "cdc_orders_to_ods": 1,
    "cdc_users_to_ods": 1,
    "ods_to_dwd_orders": 1,
    "dwd_to_wide_orders": 6,
    "wide_to_serving_upsert": 4,
    "cdc_to_serving_chain": 7,
    "checked_serving_sink": 8,
    "stream_wide_orders": 2,
    "layered_dwd_orders": 2,
    "layered_dwd_users": 1,
    "layered_dws_summary": 7,
    "layered_ads_metrics": 9,
    "cdc_to_lake_chain": 2,
    "lake_orders_upsert": 1,
    "lake_users_upsert": 1,
    "stream_dws_summary": 3,
    "stream_ads_growth": 3,
    "stream_top_orders": 1,
    "stream_revenue_deltas": 2,
    "stream_latency_monitor": 1,
    "stream_overdue_orders": 1,
    "stream_lifecycle_matches": 2,
    "capture_feed_split": 2,
    "capture_feed_wide_orders": 4,
    "topic_latest_values": 1,
}


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    return EdgeCaseShop(seed=1).deliver(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def slicing_spark(spark):
    """Return a session that treats any group of more than a few rows as skewed and compacts table changes early."""
    session = spark.newSession()
    session.conf.set(MAX_CHANGE_FOLDERS_SETTING, "3")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="module")
def run_ahead():
    """Start all selected cases of a test concurrently when the first runs, as small queries leave most cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}

    def run(request, check) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(check, item.callspec.params["name"])
        futures[request.node].result()

    yield run
    pool.shutdown(cancel_futures=True)


# The dashboard commits a batch for each of the sample's 46 days, so it is only tested on the smaller datasets.
@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if name != "lake_live_dashboard"]
)
def test_matches_sql_on_sample_data(spark, data_root, run_ahead, request, name):
    folder = data_root / "sf0.01"
    run_ahead(
        request,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, str(folder)), name, folder
        ),
    )


@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if name not in STREAMING_QUERIES]
)
def test_matches_sql_on_edge_cases_with_hot_keys(
    slicing_spark, awkward_folder, run_ahead, request, name
):
    def check(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](slicing_spark, str(awkward_folder)), name, awkward_folder
        )

    run_ahead(request, check)
