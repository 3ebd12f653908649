"""Test that approximate queries stay within their documented error bounds."""

import math
import random
from collections import Counter

import pytest

from orderstrata.plans.sketches import HOT_KEY_COUNTERS
from orderstrata.queries import live, reports, validation
from orderstrata.queries.catalog import load_reference_sql
from orderstrata.streaming.monitors import HotBuyerJob
from tests.awkward_shop import EdgeCaseShop, write_shop, write_table
from tests.helpers import connect, crash_after_writes
from tests.seed_shop import make_change, order


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.1"
    return EdgeCaseShop(seed=5).deliver(tmp_path_factory.mktemp("shop"))


@pytest.mark.parametrize(
    "query, exact_sql",
    [
        (reports.approx_unique_buyers, "exact_unique_buyers"),
        (reports.approx_rolling_buyers, "exact_rolling_buyers"),
    ],
)
def test_buyer_estimates_are_within_five_percent(spark, folder, query, exact_sql):
    estimates = {row[:-1]: row[-1] for row in query(spark, str(folder)).collect()}
    with connect(folder) as connection:
        exact_counts = {
            row[:-1]: row[-1]
            for row in connection.sql(load_reference_sql(exact_sql)).fetchall()
        }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, folder):
    with connect(folder) as connection:
        latency_sql = """SELECT processed_time::DATE::VARCHAR, list(seconds ORDER BY seconds)
            FROM (SELECT *, (epoch_us(processed_time) - epoch_us(order_time)) / 1e6 AS seconds FROM serving_orders)
            WHERE seconds > 0 AND seconds < 3600 GROUP BY 1"""
        latencies_by_day = dict(connection.sql(latency_sql).fetchall())
    rows = validation.approx_latency_percentiles(spark, str(folder)).collect()
    assert sorted(row.processed_date for row in rows) == sorted(latencies_by_day)
    for day, count, *percentiles, max_latency in rows:
        assert (count, max_latency) == (
            len(latencies_by_day[day]),
            latencies_by_day[day][-1],
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in latencies_by_day[day][min_rank - 1 : max_rank]


def test_detects_hot_buyers_with_bounded_state_across_batches_and_crashes(
    spark, tmp_path
):
    buyer_ids = (
        [1] * 7000 + [2] * 200 + [3] * 159 + [100 + i % 1100 for i in range(12_641)]
    )
    random.Random(1).shuffle(buyer_ids)
    changes = [
        make_change(seq, "c", order(seq, buyer_id))
        for seq, buyer_id in enumerate(buyer_ids, start=1)
    ]
    shop_folder = write_shop(tmp_path / "shop")
    job_folder = str(tmp_path / "job")
    for part in range(3):
        write_table(shop_folder, "order_changes", changes[part::3], part + 1)
        with crash_after_writes(tmp_path, 1), pytest.raises(Exception, match="Crash"):
            live.approx_hot_buyers(spark, str(shop_folder), job_folder)
        hot_buyers = live.approx_hot_buyers(
            spark, str(shop_folder), job_folder
        ).collect()

    exact_counts = Counter(buyer_ids)
    assert {row.user_id for row in hot_buyers} == {1, 2}
    assert all(
        row.total_rows == 20_000
        and 0 <= exact_counts[row.user_id] - row.estimated_rows <= 20
        for row in hot_buyers
    )
    assert (
        HotBuyerJob(spark, job_folder).summaries.read_last().count() == HOT_KEY_COUNTERS
    )
