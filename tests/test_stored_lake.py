"""Tests for the stored lake: views and reports show only complete batches, and updates are incremental."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from orderstrata.jobs.lake import Lake
from orderstrata.queries import lake, reports
from orderstrata.sources.shop import Shop
from orderstrata.streaming.lake import LakeJob, OrderLakeJob
from tests.awkward_shop import write_shop, write_table
from tests.helpers import (
    Crash,
    assert_matches_sql,
    crash_after_writes,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.seed_shop import NOON, ORDERS, USERS, make_change, order, user


def run_lake_job(spark, folder, path, **options) -> LakeJob:
    reader = Shop(spark, str(folder))
    return LakeJob(spark, str(path), NOON, reader.early_rows(), **options).run(
        reader.live_orders(), reader.live_users()
    )


def test_registered_views_show_only_complete_batches(spark, tmp_path):
    folder = write_shop(tmp_path / "shop", source_orders=ORDERS, source_users=USERS)
    path = tmp_path / "lake"
    ranked_orders_df = run_lake_job(spark, folder, path).lake.ranked_orders()
    ranks_df = ranked_orders_df.select(
        "order_id", "daily_order_rank", "category_order_rank"
    )
    assert collect_sorted_rows(ranks_df) == [
        (11, 2, 2),
        (12, 1, 1),
        (13, 3, 1),
        (14, 4, 1),
        (15, 5, 1),
    ]
    assert spark.sql(
        "SELECT total_orders, top_category FROM ads_metrics"
    ).collect() == [(5, "ELEC")]
    assert spark.sql("SELECT DISTINCT user_age_days FROM dwd_users").collect() == [
        (14,)
    ]
    assert spark.sql("SELECT * FROM ods_orders").count() == 0

    def get_row_counts() -> list[int]:
        return [spark.table(view).count() for view in ("dwd_orders", "dwd_users")]

    write_table(folder, "order_changes", [make_change(1, "c", order(16, 6))], part=1)
    write_table(folder, "user_changes", [make_change(2, "c", user(6))], part=1)
    with crash_after_writes(path, 1), pytest.raises(StreamingQueryException):
        run_lake_job(spark, folder, path)
    Lake(spark, str(path)).register_views()
    assert get_row_counts() == [5, 5]
    run_lake_job(spark, folder, path)
    assert get_row_counts() == [6, 6] and spark.sql(
        "SELECT total_orders FROM ads_metrics"
    ).collect() == [(6,)]


def test_daily_report_prunes_partitions_and_counts_moved_order_once(spark, tmp_path):
    december_orders = [
        order(key, order_time=datetime(2023, 12, 5)) for key in range(100, 400)
    ]
    date_changes = [
        make_change(1, "u", order(11, order_time=datetime(2023, 12, 5))),
        make_change(2, "u", order(100)),
    ]
    date_changes += [make_change(3, "u", order(12, order_time=datetime(2024, 1, 14)))]
    folder = write_shop(
        tmp_path / "shop",
        source_orders=ORDERS + december_orders,
        source_users=USERS,
        order_changes=date_changes,
    )
    path = run_lake_job(spark, folder, tmp_path / "lake").path

    days = date(2023, 12, 5), date(2024, 1, 14), date(2024, 1, 15)
    assert [
        reports.daily_revenue(spark, "unread", day, path).first().daily_orders
        for day in days
    ] == [300, 1, 4]
    for name in ("daily_revenue", "today_sales_report", "first_tier_today_summary"):
        report_df = getattr(reports, name)(spark, "unread", lake=path)
        assert (
            re.search(
                r"PartitionFilters: .*part#\d+ = 2024-01", get_physical_plan(report_df)
            )
            and count_scanned_rows(report_df) < 30
        )
    for name in ("today_sales_report", "growth_report", "user_profile_report"):
        assert_matches_sql(
            getattr(reports, name)(spark, "unread", lake=path), name, folder
        )
    assert_matches_sql(
        lake.lake_ads_metrics_view(spark, "unread", lake=path),
        "lake_ads_metrics_view",
        folder,
    )
    assert_matches_sql(
        reports.lake_live_dashboard(spark, "unread", lake=path),
        "lake_live_dashboard",
        folder,
    )


def test_dashboard_scans_each_table_once_without_broadcast(spark, tmp_path):
    folder = write_shop(tmp_path / "shop", source_orders=ORDERS, source_users=USERS)
    reports.lake_live_dashboard(spark, str(folder), str(tmp_path / "lake"))
    report_df = reports.lake_live_dashboard(
        spark, "unread", lake=str(tmp_path / "lake")
    )
    assert "Broadcast" not in get_physical_plan(report_df)
    assert count_scanned_rows(report_df) == len(ORDERS) + len(USERS)


def test_report_raises_when_lake_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No lake"):
        reports.daily_revenue(spark, "unread", lake=str(tmp_path))


def test_insert_writes_one_order_and_one_event_regardless_of_rank_changes(
    spark, tmp_path
):
    orders = [order(key, amount=f"{key}.00") for key in range(1, 201)]
    insert = make_change(1, "c", order(999, 1, "150.50"))
    folder = write_shop(tmp_path / "shop", source_orders=orders, order_changes=[insert])
    job = OrderLakeJob(spark, str(tmp_path / "lake"), NOON, publish_changes=True)
    job.run(Shop(spark, str(folder)).live_orders())
    assert [
        log.read([1]).count()
        for log in (job.lake.orders.log, job.feed, job.lake.ranks.log)
    ] == [1, 1, 151]
    assert_matches_sql(job.lake.ranked_orders(), "lake_orders_upsert", folder)


def test_early_rows_are_replaced_only_by_valid_versions_and_can_be_backfilled_later(
    spark, tmp_path
):
    early_orders = [order(key) | {"data_layer": "ODS"} for key in (1, 2, 3)]
    invalid_updates = [
        make_change(10 + key, "u", order(key, amount="0.00")) for key in (1, 2)
    ]
    folder = write_shop(
        tmp_path / "shop", early_lake_orders=early_orders, order_changes=invalid_updates
    )
    path = tmp_path / "lake"
    run_lake_job(spark, folder, path)
    assert collect_sorted_rows(spark.table("ods_orders"), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]

    write_table(folder, "order_changes", [make_change(5, "c", order(1))], part=1)
    job = run_lake_job(spark, folder, path, backfill=True)
    ranked_orders_df = job.lake.ranked_orders()
    assert collect_sorted_rows(
        ranked_orders_df, "order_id", "data_layer", "daily_order_rank"
    ) == [(2, "DWD", 1), (3, "DWD", 1)]
    assert spark.table("ods_orders").isEmpty()


def test_dashboard_resumes_after_crash_and_keeps_reported_days_unchanged(
    spark, tmp_path
):
    days = [NOON + timedelta(days=offset) for offset in range(3)]
    changes = [
        make_change(seq, "c", order(seq, order_time=day), day)
        for seq, day in enumerate(days, 1)
    ]
    folder = write_shop(
        tmp_path / "shop", source_users=USERS, order_changes=changes[:2]
    )
    target = tmp_path / "job"
    with crash_after_writes(target, 6), pytest.raises(Crash):
        reports.lake_live_dashboard(spark, str(folder), str(target))
    assert_matches_sql(
        reports.lake_live_dashboard(spark, str(folder), str(target)),
        "lake_live_dashboard",
        folder,
    )

    late_change = make_change(9, "c", order(9, order_time=days[1]), days[1])
    write_table(folder, "order_changes", [changes[2], late_change], part=1)
    dashboard_df = reports.lake_live_dashboard(spark, str(folder), str(target))
    assert collect_sorted_rows(
        dashboard_df, "report_date", "order_count", "growth_rate", "total_spend"
    ) == [
        ("2024-01-15", 1, None, 10),
        ("2024-01-16", 1, 0, 20),
        ("2024-01-17", 1, -0.5, 40),
    ]
