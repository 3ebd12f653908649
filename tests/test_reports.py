"""Test report results against hand-computed values, along with sort order, parameters and physical plans."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderstrata.plans.serving import Lookups
from orderstrata.queries import history, lake, reports, validation
from tests.awkward_shop import write_shop
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.seed_shop import MORNING, NOON, ORDERS, USERS, make_change, order


@pytest.fixture(scope="module")
def seeds(tmp_path_factory) -> str:
    return str(
        write_shop(
            tmp_path_factory.mktemp("seeds"), source_orders=ORDERS, source_users=USERS
        )
    )


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


def test_metrics_weight_categories_equally_and_count_buyers_per_category(spark, seeds):
    mean_of_means = pytest.approx((9500.005 + 600 + 300 + 80) / 4)
    assert collect_sorted_rows(lake.lake_ads_metrics_view(spark, seeds)) == [
        (
            "2024-01-15",
            "一线",
            5,
            Decimal("19980.01"),
            mean_of_means,
            "ELEC",
            0,
            None,
            1,
            NOON,
        )
    ]


def test_user_profile_excludes_users_without_orders(spark, seeds):
    assert reports.user_profile_report(spark, seeds).collect() == [
        ("一线", "中国移动", 2, 3, Decimal("19300.01"), Decimal("6433.34")),
        ("一线", "其他", 2, 2, Decimal("680.00"), Decimal("340.00")),
    ]
    assert (
        reports.user_profile_report(spark, seeds, today=date(2024, 2, 14)).count() == 2
    )
    assert (
        reports.user_profile_report(spark, seeds, today=date(2024, 2, 15)).count() == 0
    )


def test_growth_skips_missing_dates_and_uses_revenue_before_cutoff(spark, tmp_path):
    revenue_by_day = {1: "100.00", 9: "110.00", 10: "110.00", 14: "2200.00"}
    orders = [
        order(day, 1, amount, order_time=datetime(2024, 1, day))
        for day, amount in revenue_by_day.items()
    ]
    folder = write_shop(
        tmp_path,
        source_orders=[*orders, order(99, order_time=None)],
        source_users=USERS,
    )
    assert reports.growth_report(spark, str(folder)).select(
        "metric_date", "growth_rate", "growth_level"
    ).collect() == [
        ("2024-01-14", 19, "高增长"),
        ("2024-01-10", 0, "负增长"),
        ("2024-01-09", Decimal("0.1"), "中增长"),
    ]


def test_sales_report_for_given_day_is_sorted_by_revenue_descending(spark, sample):
    day = date(2023, 12, 12)
    revenues = [
        row.revenue for row in reports.today_sales_report(spark, sample, day).collect()
    ]
    assert len(revenues) > 3 and revenues == sorted(revenues, reverse=True)
    assert reports.daily_revenue(spark, sample, day).first().daily_revenue == sum(
        revenues
    )


def test_tier_summary_matches_filtered_summary_view(spark, sample):
    expected_df = lake.lake_dws_summary_view(spark, sample).filter(
        "city_level = '其他' AND stat_date = '2023-12-12'"
    )
    actual = collect_sorted_rows(
        reports.first_tier_today_summary(spark, sample, "其他", date(2023, 12, 12))
    )
    assert actual and actual == collect_sorted_rows(expected_df.drop("stat_time"))


def test_time_travel_and_net_changes_respect_timestamp_parameters(spark, tmp_path):
    times = [MORNING + timedelta(hours=hour) for hour in range(3)]
    changes = [
        make_change(seq, op, order(1, user_id=seq), ts)
        for seq, op, ts in zip((1, 2, 3), "cud", times)
    ]
    folder = str(write_shop(tmp_path, order_changes=changes))
    assert [
        collect_sorted_rows(history.orders_time_travel(spark, folder, ts), "user_id")
        for ts in times
    ] == [[(1,)], [(2,)], []]
    assert collect_sorted_rows(
        history.orders_net_changes(spark, folder, times[0], times[1]), "change_kind"
    ) == [("updated",)]
    assert (
        history.orders_net_changes(
            spark, folder, datetime(2024, 1, 1), times[2]
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="first moment"):
        history.orders_net_changes(spark, folder, times[1], times[0])


def test_serving_latency_bounds_and_lookups(spark, tmp_path):
    latencies = [0, 4, 5, 10, 3600]
    serving_orders = [
        order(latency, processed_time=MORNING + timedelta(seconds=latency))
        for latency in latencies
    ]
    folder = str(write_shop(tmp_path, serving_orders=serving_orders))
    assert validation.serving_performance_summary(spark, folder).collect() == [
        (5, 3, Decimal("6.33"), "良好")
    ]
    assert collect_sorted_rows(
        validation.latest_processed_orders(spark, folder, 2), "position", "order_id"
    ) == [(1, 3600), (2, 10)]
    assert collect_sorted_rows(
        validation.latest_processed_orders(spark, folder, order_id=0),
        "position",
        "order_id",
    ) == [(1, 0)]
    result_df = validation.serving_filtered_lookup(
        spark, folder, Lookups(order_id=0, status="SHIPPED")
    )
    assert collect_sorted_rows(result_df, "lookup", "order_id") == [("order", 0)]
    assert "Or(EqualTo(order_id,0),EqualTo(order_status,SHIPPED))" in get_physical_plan(
        result_df
    )


def test_daily_revenue_prunes_columns_and_pushes_down_date_filter(spark, sample):
    plan = get_physical_plan(reports.daily_revenue(spark, sample))
    assert "GreaterThanOrEqual(order_time,2024-01-15T00:00)" in plan
    assert "product_name" not in plan and "source_users" not in plan


def test_growth_report_reduces_hot_keys_before_shuffle_and_avoids_python_udfs(
    spark, sample
):
    plan = get_physical_plan(reports.growth_report(spark, sample))
    assert "row_number(), 1, Partial" in plan
    assert not any(
        operator in plan
        for operator in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )
