"""Business reports over the coded orders and users from the detail layer of either design."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions import times
from orderstrata.functions.decimals import money_sum, safe_divide
from orderstrata.plans.summary import (
    aggregate_sales_per_buyer,
    aggregate_total_sales,
    with_growth,
)
from orderstrata.schemas import MONEY, SHARE

GROWTH_DAYS = 7
PROFILE_DAYS = 30


def compute_sales_for_day(orders: DataFrame, users: DataFrame, day: date) -> DataFrame:
    """Aggregate a day's sales by city level and category, highest revenue first. Unknown buyers have a null level."""
    day_orders = orders.filter(F.col("order_date") == day.isoformat())
    group_columns = ["city_level", "product_category_code"]
    return (
        aggregate_total_sales(
            aggregate_sales_per_buyer(
                day_orders, users, ["product_category_code"], "left"
            ),
            group_columns,
        )
        .select(
            *group_columns,
            "order_count",
            "revenue",
            safe_divide("revenue", "order_count", MONEY).alias("avg_order_value"),
        )
        .orderBy(F.desc("revenue"), *group_columns)
    )


def compute_revenue_for_day(orders: DataFrame, day: date) -> DataFrame:
    """Return one row with the day's revenue and order count, or no rows if the day has no orders."""
    return (
        orders.filter(F.col("order_date") == day.isoformat())
        .groupBy("order_date")
        .agg(
            money_sum("total_amount").alias("daily_revenue"),
            F.count("*").alias("daily_orders"),
        )
    )


def compute_recent_growth(
    orders: DataFrame, users: DataFrame, today: date, days: int = GROWTH_DAYS
) -> DataFrame:
    """Compute revenue growth rates and levels for known buyers, starting ``days`` before today, newest first.

    All dates are aggregated before filtering, because the first date's baseline can lie any time before the cutoff.
    """
    daily_sales = aggregate_total_sales(
        aggregate_sales_per_buyer(orders, users, ["order_date"], "inner"),
        ["order_date", "city_level"],
    )
    return (
        with_growth(
            daily_sales.withColumnsRenamed(
                {"order_date": "metric_date", "revenue": "total_revenue"}
            )
        )
        .filter(F.col("metric_date") >= times.lookback_date_key(today, days))
        .select(
            "metric_date", "city_level", "total_revenue", "growth_rate", "growth_level"
        )
        .orderBy(F.desc("metric_date"), F.desc("total_revenue"), "city_level")
    )


def build_buyer_profile(
    orders: DataFrame, users: DataFrame, today: date, days: int = PROFILE_DAYS
) -> DataFrame:
    """Profile buyers by city level and phone carrier, starting ``days`` before today, highest spend first."""
    recent_orders = orders.filter(
        F.col("order_date") >= times.lookback_date_key(today, days)
    )
    group_columns = ["city_level", "phone_carrier"]
    return (
        aggregate_total_sales(
            aggregate_sales_per_buyer(recent_orders, users, [], "inner"), group_columns
        )
        .selectExpr(
            *group_columns,
            "unique_users AS user_count",
            "order_count AS total_orders",
            "revenue AS total_spend",
        )
        .withColumn(
            "avg_order_value", safe_divide("total_spend", "total_orders", MONEY)
        )
        .orderBy(F.desc("total_spend"), *group_columns)
    )


def compute_daily_sales(
    orders: DataFrame, users: DataFrame, user_column: str
) -> DataFrame:
    """Aggregate order count and revenue by date and ``user_column``, which is null for unknown buyers."""
    buyer_sales = aggregate_sales_per_buyer(orders, users, ["order_date"], "left")
    return aggregate_total_sales(buyer_sales, ["order_date", user_column]).drop(
        "unique_users"
    )


def build_dashboard(orders: DataFrame, users: DataFrame, day: date) -> DataFrame:
    """Report sales, growth, and 30-day buyer count and spend for each city level with orders on ``day``.

    Unknown buyers have a null level, which reports only sales. To scan both tables once, each order is counted under
    its date and, if recent, under a null date. The report runs repeatedly, so neither table is broadcast.
    """
    periods_expr = f"""inline(array(
        struct(order_date AS metric_date, order_date <= '{day.isoformat()}' AS counts),
        struct(NULL AS metric_date, is_recent AS counts)))"""
    period_orders = (
        orders.withColumn(
            "is_recent",
            F.col("order_date") >= times.lookback_date_key(day, PROFILE_DAYS),
        )
        .selectExpr("user_id", "total_amount", periods_expr)
        .filter("counts")
    )
    buyer_sales = aggregate_sales_per_buyer(
        period_orders, users.hint("merge"), ["metric_date"], "left"
    )
    totals = aggregate_total_sales(
        buyer_sales, ["metric_date", "city_level"]
    ).withColumnRenamed("revenue", "total_revenue")
    recent_totals = F.expr(
        "IF(metric_date IS NULL AND city_level IS NOT NULL, struct(unique_users, total_revenue), NULL)"
    )
    return (
        with_growth(totals)
        .withColumn(
            "recent", F.max(recent_totals).over(Window.partitionBy("city_level"))
        )
        .filter(F.col("metric_date") == day.isoformat())
        .selectExpr(
            "metric_date AS report_date",
            "city_level",
            "order_count",
            "total_revenue AS revenue",
            "nvl2(city_level, growth_rate, NULL) AS growth_rate",
            "recent.unique_users AS user_count",
            "recent.total_revenue AS total_spend",
        )
    )


def filter_summary(summary: DataFrame, city_level: str, day: date) -> DataFrame:
    """Filter the summary to one city level and date. Spark pushes both predicates below the join and aggregation."""
    return summary.filter(
        (F.col("city_level") == city_level) & (F.col("stat_date") == day.isoformat())
    )


def build_sales_cube(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of sales and exact distinct buyer counts over date, province and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for province, 1 for category.
    Each buyer has one province, so buyer counts are additive across provinces. Only the other two dimensions need
    expanding per buyer, which produces half the rows of a standard cube.
    """
    grouping_sets_expr = """inline(array(
        struct(0 AS rolled_up, order_date, product_category_code),
        struct(1 AS rolled_up, order_date, NULL AS product_category_code),
        struct(4 AS rolled_up, NULL AS order_date, product_category_code),
        struct(5 AS rolled_up, NULL AS order_date, NULL AS product_category_code)))"""
    dimensions = ["rolled_up", "order_date", "province", "product_category_code"]
    expanded_orders = orders.selectExpr("user_id", "total_amount", grouping_sets_expr)
    buyer_sales = aggregate_sales_per_buyer(
        expanded_orders,
        users,
        ["rolled_up", "order_date", "product_category_code"],
        "left",
    )
    return (
        aggregate_total_sales(buyer_sales, dimensions)
        .groupingSets(
            [dimensions, [name for name in dimensions if name != "province"]],
            *dimensions,
        )
        .agg(
            F.grouping("province").alias("all_provinces"),
            F.sum("order_count").alias("order_count"),
            money_sum("revenue").alias("revenue"),
            F.sum("unique_users").alias("unique_users"),
        )
        .withColumn("rolled_up", F.expr("rolled_up + 2 * all_provinces"))
        .drop("all_provinces")
    )


def compute_registration_cohorts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each monthly registration cohort that places an order in each month."""
    user_cohorts = users.filter("register_time IS NOT NULL").select(
        "user_id", times.month_key("register_time").alias("cohort_month")
    )
    dated_orders = orders.filter("order_time IS NOT NULL").withColumn(
        "order_month", times.month_key("order_time")
    )
    cohort_activity = aggregate_total_sales(
        aggregate_sales_per_buyer(dated_orders, user_cohorts, ["order_month"], "inner"),
        ["cohort_month", "order_month"],
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    return (
        cohort_activity.join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "order_month",
            "cohort_users",
            "unique_users AS active_users",
            "order_count",
            "revenue",
        )
        .withColumn("penetration", safe_divide("active_users", "cohort_users", SHARE))
    )
