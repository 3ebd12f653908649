"""Business reports on the current orders and users.

If ``lake`` is given, a report reads only that lake's views. Otherwise, it is computed from the change logs.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderstrata.functions.times import in_date_range
from orderstrata.jobs.exports import write_versioned_batch
from orderstrata.jobs.lake import Lake
from orderstrata.plans import reports, sketches
from orderstrata.plans.detail import coded_orders
from orderstrata.plans.lake import filter_detail_rows, build_order_lake, build_user_lake
from orderstrata.plans.summary import build_lake_summary
from orderstrata.queries import RUN_CLOCK, RUN_DATE
from orderstrata.session import resolve_work_folder
from orderstrata.sources.shop import Shop
from orderstrata.streaming.dashboard import DashboardJob


def _load_detail_tables(
    spark: SparkSession,
    data_dir: str,
    lake: str | None,
    first: date | None = None,
    last: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the detail orders and users. Without a ``lake``, ``first`` and ``last`` optionally bound the order dates."""
    if lake is not None:
        views = Lake(spark, lake).register_views()
        return views["dwd_orders"], views["dwd_users"]
    shop = Shop(spark, data_dir)
    date_filter = first and in_date_range("order_time", first, last)
    orders = (
        shop.orders().current_of_few(date_filter)
        if last
        else shop.orders().current(date_filter)
    )
    return filter_detail_rows(build_order_lake(orders)), filter_detail_rows(
        build_user_lake(shop.users().current())
    )


def lake_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lake: str | None = None,
    day: date = RUN_DATE,
) -> DataFrame:
    """Load a lake in daily batches, and return the sales, growth and buyer metrics reported after each batch.

    If an existing ``lake`` is given, return its current metrics for ``day`` instead.
    """
    if lake is not None:
        return reports.build_dashboard(*_load_detail_tables(spark, data_dir, lake), day)
    shop = Shop(spark, data_dir)
    job = DashboardJob(spark, resolve_work_folder(spark, target), RUN_CLOCK)
    return job.catch_up(shop.orders(), shop.users()).reports.read().drop("batch")


def today_sales_report(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE, lake: str | None = None
) -> DataFrame:
    """Return today's sales by city level and category, sorted by revenue descending."""
    return reports.compute_sales_for_day(
        *_load_detail_tables(spark, data_dir, lake, today, today), today
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE, lake: str | None = None
) -> DataFrame:
    """Return the revenue and valid order count for ``day``."""
    if lake is not None:
        return reports.compute_revenue_for_day(
            Lake(spark, lake).register_views()["dwd_orders"], day
        )
    orders = (
        Shop(spark, data_dir)
        .orders()
        .current_of_few(in_date_range("order_time", day, day))
    )
    return reports.compute_revenue_for_day(build_order_lake(orders), day)


def first_tier_today_summary(
    spark: SparkSession,
    data_dir: str,
    city_level: str = "一线",
    day: date = RUN_DATE,
    lake: str | None = None,
) -> DataFrame:
    """Return the lake summary for one city level and day. Defaults to first-tier cities on the run date."""
    summary = build_lake_summary(*_load_detail_tables(spark, data_dir, lake, day, day))
    return reports.filter_summary(summary, city_level, day).drop("stat_time")


def growth_report(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE, lake: str | None = None
) -> DataFrame:
    """Return day-over-day revenue growth and its grade for each city level over the past week."""
    return reports.compute_recent_growth(
        *_load_detail_tables(spark, data_dir, lake), today
    )


def user_profile_report(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE, lake: str | None = None
) -> DataFrame:
    """Profile buyers from the past 30 days by city level and phone carrier, sorted by spend descending."""
    return reports.build_buyer_profile(
        *_load_detail_tables(
            spark, data_dir, lake, today - timedelta(days=reports.PROFILE_DAYS)
        ),
        today
    )


def city_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by raw city name. As in the layered architecture, orders of any amount are included."""
    shop = Shop(spark, data_dir)
    return reports.compute_daily_sales(
        coded_orders(shop.orders().current()), shop.users().current(), "city"
    )


def city_level_daily_sales(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Return daily sales of valid orders by city level. Unlike the lake summary, this includes unknown buyers."""
    daily_sales = reports.compute_daily_sales(
        *_load_detail_tables(spark, data_dir, lake), "city_level"
    )
    return daily_sales.withColumnRenamed("order_date", "metric_date")


def sales_cube(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Return a cube of sales and exact buyer counts over date, province and category, for dashboard drill-downs."""
    return reports.build_sales_cube(*_load_detail_tables(spark, data_dir, lake))


def registration_cohorts(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Count the buyers in each monthly registration cohort by order month."""
    return reports.compute_registration_cohorts(
        *_load_detail_tables(spark, data_dir, lake)
    )


def approx_unique_buyers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Write buyer sketches per day and city level, and use them to estimate daily, weekly and monthly unique buyers."""
    daily_sketches = sketches.build_daily_buyer_sketches(
        *_load_detail_tables(spark, data_dir, lake), ["city_level"]
    )
    return sketches.estimate_buyers_per_period(
        write_versioned_batch(daily_sketches, resolve_work_folder(spark, target)),
        ["city_level"],
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Return the trailing 30-day buyer profile for each date, with unique buyers estimated from daily sketches."""
    group_cols = ["city_level", "phone_carrier"]
    return sketches.estimate_rolling_buyers(
        sketches.build_daily_buyer_sketches(
            *_load_detail_tables(spark, data_dir, lake), group_cols
        ),
        group_cols,
    )
