"""Forecast daily orders per category using multiplicative weekly seasonality and a damped trend.

Sale days have several times the normal volume and do not predict the following week. Seasonality is therefore
estimated from medians, and outlier days are excluded from the trend. The full history is used, with exponentially
decaying weights.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions import rules
from orderstrata.session import materialized

HORIZON_DAYS = 7
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 14.0
OUTLIER_TOLERANCE = 0.5
TREND_DAMPING = 0.5

_CATEGORY_COLUMN = "product_category_code"


def backtest(
    orders: DataFrame, start: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast the week beginning at ``start`` from all earlier days, and return it with actuals and a baseline.

    The baseline is the mean of the same weekday over the last four weeks. Daily aggregation leaves one row per day and
    category, so window partition sizes are bounded by the date range rather than by order volume.
    """
    days = _daily_counts(orders, start).withColumns(
        {
            "weekday": F.expr("pmod(day, 7)"),
            "past": F.expr("IF(day < 0, actual_orders, NULL)"),
            # Weighted percentiles require integer weights. Round up so that even the oldest day has a nonzero weight.
            "weight": F.expr(
                f"greatest(ceil(1e9 * pow(2, least(day, 0) / {half_life_days}D)), 1)"
            ),
        }
    )
    recent_orders = F.expr(f"IF(day >= -{BASELINE_DAYS}, past, NULL)")
    return (
        _with_trend(_with_weekly_seasonality(days))
        .withColumn(
            "baseline_orders",
            F.avg(recent_orders).over(Window.partitionBy(_CATEGORY_COLUMN, "weekday")),
        )
        .filter("day >= 0")
        .selectExpr(
            f"string(date_add(DATE '{start}', day)) AS forecast_date",
            _CATEGORY_COLUMN,
            "actual_orders",
            "baseline_orders",
            "pattern * greatest(trend, 0) AS forecast_orders",
        )
    )


def _with_weekly_seasonality(days: DataFrame) -> DataFrame:
    """Add a nonzero seasonal factor per weekday, pooled across categories to reduce noise for low-volume ones."""
    with_totals = days.withColumn(
        "past_of_shop", F.sum("past").over(Window.partitionBy("weekday", "day"))
    )
    return with_totals.withColumn(
        "pattern",
        _weighted_median("past_of_shop").over(Window.partitionBy("weekday")) + 1,
    )


def _weighted_median(column: str) -> Column:
    return F.percentile(column, 0.5, F.col("weight"))


def _with_trend(days: DataFrame) -> DataFrame:
    """Add a damped weighted least-squares trend per category, fitted on deseasonalized history excluding outliers."""
    by_category = Window.partitionBy(_CATEGORY_COLUMN)

    def weighted_mean(expr: str) -> Column:
        return F.try_divide(
            F.sum(F.expr(f"usual * {expr}")).over(by_category),
            F.sum("usual").over(by_category),
        )

    is_inlier = f"abs(level - median_level) <= {OUTLIER_TOLERANCE} * median_level"
    slope_term = (
        TREND_DAMPING
        * F.try_divide(
            weighted_mean("offset * level"), weighted_mean("offset * offset")
        )
        * F.col("offset")
    )
    return (
        days.withColumn("level", F.expr("past / pattern"))
        .withColumn("median_level", _weighted_median("level").over(by_category))
        .withColumn("usual", F.expr(f"IF({is_inlier}, double(weight), NULL)"))
        .withColumn("offset", F.col("day") - weighted_mean("day"))
        .withColumn(
            "trend",
            F.coalesce(weighted_mean("level"), "median_level")
            + F.coalesce(slope_term, F.lit(0)),
        )
    )


def _daily_counts(orders: DataFrame, start: date) -> DataFrame:
    """Count orders per category and ``day`` (offset from ``start``), zero-filling gaps from the first order onwards."""
    order_days = orders.selectExpr(
        _CATEGORY_COLUMN, f"datediff(order_time, DATE '{start}') AS day"
    ).filter(f"day < {HORIZON_DAYS}")
    counts = materialized(
        order_days.groupBy(_CATEGORY_COLUMN, "day").agg(F.count("*").alias("orders"))
    )
    codes = [*rules.category_code.codes.values(), rules.category_code.fallback]
    date_spine = (
        counts.selectExpr(f"least(min(day), -{BASELINE_DAYS}) AS first")
        .selectExpr(f"explode(sequence(first, {HORIZON_DAYS - 1})) AS day")
        .select(
            F.explode(F.lit(codes)).alias(_CATEGORY_COLUMN),
            "day",
            F.lit(0).alias("orders"),
        )
    )
    return (
        counts.unionByName(date_spine)
        .groupBy(_CATEGORY_COLUMN, "day")
        .agg(F.sum("orders").alias("actual_orders"))
    )


def summarize_errors(backtest_results: DataFrame) -> DataFrame:
    """Sum the absolute forecast and baseline errors per category, with a grand total row under a null category."""
    return backtest_results.rollup(_CATEGORY_COLUMN).agg(
        F.expr("sum(actual_orders) AS actual_orders"),
        F.expr("sum(abs(forecast_orders - actual_orders)) AS forecast_error"),
        F.expr("sum(abs(baseline_orders - actual_orders)) AS baseline_error"),
    )
