"""End-to-end latency metrics for served orders.

Latency is measured from ``order_time`` to ``processed_time``. Backdated and replayed orders would skew an average,
so averages and percentiles use only latencies above zero and below one hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.functions.decimals import safe_divide
from orderstrata.schemas import SECONDS

MAX_MEASURED_LATENCY_SECONDS = 3600
PERCENTILE_ACCURACY = 10_000


def _with_latency(
    served_orders: DataFrame, start_column: str = "order_time"
) -> DataFrame:
    """Add the rounded ``latency_seconds``, and the exact value as ``measured`` if it is in the range used for averages."""
    return served_orders.withColumn(
        "latency", times.seconds_between(start_column, "processed_time")
    ).withColumns(
        {
            "latency_seconds": F.col("latency").cast(SECONDS),
            "measured": F.expr(
                f"IF(latency > 0 AND latency < {MAX_MEASURED_LATENCY_SECONDS}, latency, NULL)"
            ),
        }
    )


def summarize_performance(
    served_orders: DataFrame, start_column: str = "order_time"
) -> DataFrame:
    """Return one row with the total and measured order counts, the average latency and its grade."""
    totals = _with_latency(served_orders, start_column).selectExpr(
        "count(*) AS total_orders",
        "count(measured) AS measured_orders",
        "sum(measured) AS measured_seconds",
    )
    return (
        totals.withColumn(
            "avg_latency_seconds",
            safe_divide("measured_seconds", "measured_orders", SECONDS),
        )
        .withColumn("grade", rules.latency_grade(F.col("avg_latency_seconds")))
        .drop("measured_seconds")
    )


def grade_latencies(
    served_orders: DataFrame, start_column: str = "order_time"
) -> DataFrame:
    """Return each order's latency and grade. Orders with a null latency are graded on the table's average."""
    avg_latency = (
        summarize_performance(served_orders, start_column)
        .select("avg_latency_seconds")
        .scalar()
    )
    return _with_latency(served_orders, start_column).select(
        "order_id",
        "order_status",
        "latency_seconds",
        times.time_of_day(start_column).alias("source_time"),
        times.time_of_day("processed_time").alias("result_time"),
        rules.latency_grade(F.coalesce("latency_seconds", avg_latency)).alias("grade"),
    )


def compute_daily_percentiles(served_orders: DataFrame) -> DataFrame:
    """Compute p50, p90, p99 and maximum latency per processing date. Percentiles use mergeable quantile sketches."""
    return (
        _with_latency(served_orders)
        .filter("measured IS NOT NULL")
        .select(
            times.date_key("processed_time").alias("processed_date"),
            F.col("measured").cast("double"),
        )
        .groupBy("processed_date")
        .agg(
            F.count("*").alias("measured_orders"),
            F.percentile_approx(
                "measured", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
            ).alias("seconds"),
            F.max("measured").alias("max_seconds"),
        )
        .selectExpr(
            "processed_date",
            "measured_orders",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
            "max_seconds",
        )
    )


def compute_sliding_window_grades(
    served_orders: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute order counts per grade and average latency over sliding processing-time windows. Supports streaming."""

    def count_grade(grade: str) -> Column:
        return F.count_if(F.col("grade") == grade)

    return (
        _with_latency(
            served_orders.filter(
                "processed_time IS NOT NULL AND order_time IS NOT NULL"
            )
        )
        .withColumn("grade", rules.latency_grade(F.col("latency_seconds")))
        .groupBy(F.window("processed_time", window_duration, slide_duration))
        .agg(
            F.count("*").alias("order_count"),
            count_grade(rules.EXCELLENT).alias("excellent"),
            count_grade(rules.GOOD).alias("good"),
            count_grade(rules.SLOW).alias("slow"),
            F.expr("avg(double(measured)) AS avg_latency_seconds"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
