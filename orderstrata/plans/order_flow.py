"""Order lifecycle and status transition metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.functions.decimals import money_sum
from orderstrata.operators.changelog import (
    first_inserts,
    group_in_log_order,
    is_delete,
    merge_unchanged_versions,
)
from orderstrata.operators.joins import salted_join
from orderstrata.operators.ordered import OrderedGroups, adjacent_row, row_count

PENDING_SLA = timedelta(hours=48)


def compute_status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses and compute the average dwell time in the source status."""
    status_events = changes.filter(
        "op = 'c' OR (op = 'u' AND old_row IS NOT NULL AND old_row.order_status IS DISTINCT FROM order_status)"
    ).selectExpr(
        "order_id",
        "seq",
        "op",
        "change_time",
        "old_row.order_status AS from_status",
        "order_status AS to_status",
    )
    return (
        group_in_log_order(changes, ["order_id"])
        .before(status_events, previous=adjacent_row("change_time"))
        .filter("op = 'u'")
        .withColumn(
            "dwell", times.micros_between("previous.change_time", "change_time")
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT order_id) AS distinct_orders"),
            F.expr("count(dwell) AS timed_transitions"),
            F.expr(f"avg(dwell) / {times.MICROS_PER_SECOND} AS avg_dwell_seconds"),
        )
    )


def compute_fulfilment_times(changes: DataFrame) -> DataFrame:
    """Compute the microseconds to first shipment and first completion for each order placed as pending."""
    placed_orders = (
        first_inserts(changes, ["order_id"])
        .filter("order_status = 'PENDING'")
        .selectExpr(
            "order_id",
            "seq AS placed_seq",
            "change_time AS placed_time",
            "product_category",
        )
        .withColumn("product_category_code", rules.category_code("product_category"))
    )
    status_events = changes.filter(~is_delete()).filter(
        "op = 'c' OR order_status IN ('SHIPPED', 'COMPLETED')"
    )
    status_events = status_events.select(
        "order_id", "seq", "order_status", "change_time"
    )

    def micros_to_status(status: str) -> Column:
        reached_at = F.expr(
            f"min_by(change_time, IF(order_status = '{status}' AND seq > placed_seq, seq, NULL))"
        )
        return times.micros_between("placed_time", reached_at)

    return (
        salted_join(
            status_events,
            placed_orders,
            "order_id",
            "inner",
            spread_by="seq",
            like=changes,
        )
        .groupBy("order_id", "placed_time", "product_category_code")
        .agg(
            micros_to_status("SHIPPED").alias("ship_wait"),
            micros_to_status("COMPLETED").alias("complete_wait"),
        )
        .withColumn("placed_date", times.date_key("placed_time"))
    )


def compute_fulfilment_funnel(fulfilment_times: DataFrame) -> DataFrame:
    """Aggregate ``compute_fulfilment_times`` output into counts and exact percentiles per date and category.

    Scans the input several times. The value at rank k is the largest one with fewer than k smaller values. Counting
    those uses a window that can be split across tasks, whereas the built-in exact percentile would collect all of a
    group's values in one task.
    """
    group_keys = ["placed_date", "product_category_code"]
    funnel = fulfilment_times.groupBy(*group_keys).agg(
        F.expr("count(*) AS placed_orders"),
        F.expr("count(ship_wait) AS shipped_orders"),
        F.expr("count(complete_wait) AS completed_orders"),
    )
    durations = fulfilment_times.unpivot(
        [*group_keys, "order_id"], ["ship_wait", "complete_wait"], "step", "wait"
    ).filter("wait IS NOT NULL")
    ranked_durations = OrderedGroups(durations, [*group_keys, "step"], "wait").before(
        durations, shorter=row_count()
    )

    def percentile(step: str, count_column: str, percent: int) -> Column:
        within_percentile = (
            f"step = '{step}_wait' AND 100 * shorter < {percent} * {count_column}"
        )
        return F.expr(
            f"max(IF({within_percentile}, wait, NULL)) / {times.MICROS_PER_SECOND} AS {step}_p{percent}_seconds"
        )

    # The funnel has at most four rows per date, so it is small enough to broadcast.
    percentiles = (
        ranked_durations.join(F.broadcast(funnel), group_keys)
        .groupBy(*group_keys)
        .agg(
            percentile("ship", "shipped_orders", 50),
            percentile("ship", "shipped_orders", 90),
            percentile("complete", "completed_orders", 50),
        )
    )
    return funnel.join(percentiles, group_keys, "left")


def find_pending_intervals(
    history: DataFrame, sla: timedelta = PENDING_SLA
) -> DataFrame:
    """Return each order's contiguous pending intervals with their SLA deadlines. ``history`` must be deduplicated."""
    flagged_history = history.withColumn(
        "is_pending", ~is_delete() & F.expr("order_status <=> 'PENDING'")
    )
    return (
        merge_unchanged_versions(
            OrderedGroups(history, ["order_id"], "seq"), flagged_history, ["is_pending"]
        )
        .filter("is_pending")
        .selectExpr(
            "order_id",
            "seq AS start_seq",
            "user_id",
            "change_time AS pending_since",
            "ended_time",
        )
        .withColumn("due_time", F.col("pending_since") + sla)
    )


def find_lifecycle_matches(history: DataFrame) -> DataFrame:
    """Find each sequence of a PENDING insert followed directly by SHIPPED and COMPLETED updates.

    Updates that do not change the status are ignored. ``history`` must be deduplicated.
    """
    groups = OrderedGroups(history, ["order_id"], "seq")
    status_events = (
        groups.before(history, previous=adjacent_row("order_status"))
        .filter(
            "op <> 'u' OR previous IS NULL OR previous.order_status IS DISTINCT FROM order_status"
        )
        .drop("previous")
    )
    adjacent_event = adjacent_row("seq", "op", "order_status", "change_time")
    return (
        groups.after(
            groups.before(status_events, previous=adjacent_event),
            following=adjacent_event,
        )
        .filter("previous.op = 'c' AND previous.order_status = 'PENDING'")
        .filter("op = 'u' AND order_status = 'SHIPPED'")
        .filter("following.op = 'u' AND following.order_status = 'COMPLETED'")
        .selectExpr(
            "order_id",
            "previous.seq AS insert_seq",
            "previous.change_time AS placed_time",
            "change_time AS shipped_time",
            "following.change_time AS completed_time",
        )
    )


def compute_revenue_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate revenue additions and retractions by commit hour and order date. ``changes`` must be deduplicated."""
    entries_sql = """stack(2,
        op <> 'd', order_time, total_amount,
        false, old_row.order_time, IF(op = 'u', old_row.total_amount, NULL)
    ) AS (is_added, order_time, total_amount)"""
    return (
        changes.selectExpr("change_time", entries_sql)
        .filter("total_amount > 0")
        .groupBy(
            times.hour_start("change_time").alias("change_hour"),
            times.date_key("order_time").alias("order_date"),
        )
        .agg(
            F.expr("count_if(is_added) AS added_rows"),
            F.expr("count_if(NOT is_added) AS retracted_rows"),
            money_sum(F.expr("IF(is_added, total_amount, -total_amount)")).alias(
                "revenue_delta"
            ),
        )
    )
