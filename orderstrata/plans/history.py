"""Point-in-time queries over table history.

Queries that span many timestamps run in a single pass: each version emits a positive delta when it becomes valid
and a negative delta when it expires, and running totals of these deltas give the state at any time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.functions.compare import any_field_differs
from orderstrata.functions.decimals import money_or_zero, money_sum
from orderstrata.operators.changelog import (
    ChangingTable,
    group_in_log_order,
    is_delete,
    latest_by_key,
    merge_unchanged_versions,
)
from orderstrata.operators.ordered import OrderedGroups, max_value, total
from orderstrata.operators.unions import union_all
from orderstrata.schemas import MONEY_SUM

RETAINED_SNAPSHOTS = 24
OPEN_STATUSES = ("PENDING", "SHIPPED")
TRACKED_USER_COLUMNS = ("username", "email", "phone", "city")

# Sentinel in epoch microseconds that sorts snapshot rows before all changes.
_MIN_TIME_SENTINEL = -(2**62)


def compute_net_changes(
    orders: ChangingTable, since: datetime, until: datetime
) -> DataFrame:
    """Return the net order inserts, updates and deletes between two timestamps.

    A change to ``updated_at`` alone does not count as an update.
    """
    if since > until:
        raise ValueError("The first moment must not be after the second")
    compared_columns = [
        name for name in orders.spec.value_columns if name != "updated_at"
    ]

    def get_latest_versions(versions: DataFrame, alias: str) -> DataFrame:
        row = F.when(~is_delete(), F.struct(*compared_columns)).alias(alias)
        return latest_by_key(versions, ["order_id"]).select(
            "order_id", F.col("seq").alias(f"{alias}_seq"), row
        )

    changes_in_range = (
        orders.until(until)
        .change_versions()
        .filter(F.col("change_time") > times.timestamp(since))
    )
    change_kind = (
        F.when(F.expr("old IS NULL AND new IS NOT NULL"), "inserted")
        .when(F.expr("old IS NOT NULL AND new IS NULL"), "deleted")
        .when(any_field_differs("old", "new", compared_columns), "updated")
    )
    return (
        get_latest_versions(changes_in_range, "new")
        .join(
            get_latest_versions(orders.until(since).versions(), "old"),
            "order_id",
            "left",
        )
        .filter("old_seq IS NULL OR old_seq < new_seq")
        .withColumn("change_kind", change_kind)
        .filter("change_kind IS NOT NULL")
        .selectExpr(
            "order_id",
            "change_kind",
            "old.order_status AS old_status",
            "new.order_status AS new_status",
            "old.total_amount AS old_amount",
            "new.total_amount AS new_amount",
        )
    )


def _build_order_ledger(orders: ChangingTable) -> DataFrame:
    """Emit delta entries for each valid order version: ``orders`` = 1 at its start and -1 at its end, if any.

    ``amount`` has the same sign. ``entry_time`` is null for snapshot rows.
    """
    entries_sql = """inline(array(
        struct(valid_from AS entry_time, 1 AS orders, total_amount AS amount),
        struct(valid_to AS entry_time, -1 AS orders, -total_amount AS amount)))"""
    versions = orders.validity().filter(rules.is_valid_order())
    return versions.selectExpr("*", entries_sql).filter(
        "orders = 1 OR entry_time IS NOT NULL"
    )


def _get_change_dates(orders: ChangingTable, alias: str) -> DataFrame:
    return orders.changes.select(F.to_date("change_time").alias(alias)).distinct()


def compute_hourly_totals(
    orders: ChangingTable, end_time: datetime, num_snapshots: int = RETAINED_SNAPSHOTS
) -> DataFrame:
    """Compute valid order counts and revenue per status code for hourly snapshots ending at ``end_time``."""
    start_time = times.timestamp(end_time - timedelta(hours=num_snapshots - 1))
    elapsed = F.greatest(times.micros_between(start_time, "entry_time"), F.lit(0))
    hourly_deltas = (
        _build_order_ledger(orders)
        .withColumn("elapsed", elapsed)
        .withColumn(
            "first_hour",
            F.expr(
                f"(elapsed + {times.MICROS_PER_HOUR - 1}) div {times.MICROS_PER_HOUR}"
            ),
        )
        .filter(f"first_hour < {num_snapshots}")
        .groupBy(
            "first_hour", rules.status_code("order_status").alias("order_status_code")
        )
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    )
    return (
        hourly_deltas.withColumn(
            "hour", F.expr(f"explode(sequence(first_hour, {num_snapshots - 1}))")
        )
        .groupBy(
            F.timestamp_add("HOUR", "hour", start_time).alias("snapshot_time"),
            "order_status_code",
        )
        .agg(F.sum("orders").alias("order_count"), money_sum("amount").alias("revenue"))
        .filter("order_count > 0")
    )


def compute_open_backlog(orders: ChangingTable) -> DataFrame:
    """Compute the end-of-day backlog of valid pending and shipped orders for each date with changes."""
    entries = (
        _build_order_ledger(orders)
        .filter(F.col("order_status").isin(*OPEN_STATUSES))
        .selectExpr("date(entry_time) AS day", "order_status", "orders", "amount")
    )
    date_spine = _get_change_dates(orders, "day").withColumn(
        "order_status", F.explode(F.lit(list(OPEN_STATUSES)))
    )
    # There is one row per date and status, so window partition size is bounded by the number of dates.
    cumulative_window = Window.partitionBy("order_status").orderBy(
        F.asc_nulls_first("day")
    )
    return (
        union_all(entries, date_spine)
        .groupBy("day", "order_status")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        .select(
            times.date_key("day").alias("backlog_date"),
            "order_status",
            F.coalesce(F.sum("orders").over(cumulative_window), F.lit(0)).alias(
                "open_orders"
            ),
            money_or_zero(F.sum("amount").over(cumulative_window)).alias("open_amount"),
        )
        .filter("backlog_date IS NOT NULL")
    )


def compute_revenue_restatement(orders: ChangingTable) -> DataFrame:
    """Compare each date's end-of-day order count and revenue with their current values."""
    valid_at_close = "coalesce(date(valid_from) <= day, true) AND coalesce(day < date(valid_to), true)"
    totals = (
        orders.validity()
        .filter(rules.is_valid_order())
        .withColumn("day", F.to_date("order_time"))
        .groupBy("day")
        .agg(
            F.expr(f"count_if({valid_at_close}) AS closing_orders"),
            F.expr(
                f"sum(total_amount) FILTER (WHERE {valid_at_close}) AS closing_revenue"
            ),
            F.expr("count_if(valid_to IS NULL) AS current_orders"),
            F.expr(
                "sum(total_amount) FILTER (WHERE valid_to IS NULL) AS current_revenue"
            ),
        )
    )
    return (
        _get_change_dates(orders, "day")
        .join(totals, "day", "left")
        .fillna(0)
        .withColumn(
            "revenue_change",
            F.expr("current_revenue - closing_revenue").cast(MONEY_SUM),
        )
        .selectExpr("string(day) AS report_date", "* EXCEPT (day)")
    )


def compute_user_change_fanout(
    orders: ChangingTable, user_changes: DataFrame
) -> DataFrame:
    """Count and sum the wide-table rows that each user change rewrites: the user's valid orders at that time.

    Uses running totals over each user's order ledger instead of joining the changes to the orders.
    """
    event_micros = F.coalesce(
        times.epoch_micros("entry_time"), F.lit(_MIN_TIME_SENTINEL)
    ).alias("moment")
    entries = _build_order_ledger(orders).select(
        "user_id", event_micros, "order_id", "orders", "amount"
    )
    lookup_micros = (times.epoch_micros("change_time") + 1).alias("moment")
    user_events = user_changes.select(
        "seq", "user_id", "op", "change_time", lookup_micros
    )
    order_keys = (
        orders.versions()
        .withColumnRenamed("change_time", "entry_time")
        .select("user_id", event_micros)
    )
    user_groups = OrderedGroups(
        order_keys.union(user_events.select("user_id", "moment")), ["user_id"], "moment"
    )
    timeline = union_all(entries, user_events.distinct())
    return (
        user_groups.before(
            timeline, affected_orders=total("orders"), affected_amount=total("amount")
        )
        .filter("seq IS NOT NULL")
        .select(
            "seq",
            "user_id",
            "op",
            "change_time",
            "affected_orders",
            F.col("affected_amount").cast(MONEY_SUM),
        )
    )


def build_user_history(users: ChangingTable) -> DataFrame:
    """Build an SCD Type 2 history of each user's name, contact details and city, excluding deleted periods."""
    groups = group_in_log_order(users.changes, ["user_id"])
    versions = users.versions().withColumn("gone", is_delete())
    return (
        merge_unchanged_versions(groups, versions, ["gone", *TRACKED_USER_COLUMNS])
        .filter("NOT gone")
        .selectExpr(
            "user_id",
            "seq",
            *TRACKED_USER_COLUMNS,
            "change_time AS valid_from",
            "ended_time AS valid_to",
            "ended_time IS NULL AS is_current",
        )
    )


def with_historical_and_current_city(
    orders: ChangingTable, users: ChangingTable
) -> DataFrame:
    """Enrich each current valid order with the user's city at order time and their current city.

    This is an as-of join: orders and user versions are unioned into one timeline per user, and each order takes the
    highest preceding version. The latest version is also added at the start so that it precedes every order.
    """
    after_snapshot = F.lit(_MIN_TIME_SENTINEL + 1)
    lookup_micros = F.coalesce(
        times.epoch_micros("order_time") + 1, after_snapshot
    ).alias("moment")
    order_events = orders.current(rules.is_valid_order()).select(
        "order_id", "user_id", "order_time", "total_amount", lookup_micros
    )

    versions = users.versions().select(
        "user_id",
        "seq",
        F.coalesce(times.epoch_micros("change_time"), F.lit(_MIN_TIME_SENTINEL)).alias(
            "moment"
        ),
        F.struct("seq", F.when(~is_delete(), F.col("city")).alias("city")).alias(
            "version"
        ),
    )
    latest_versions = latest_by_key(versions, ["user_id"]).selectExpr(
        "user_id", f"{_MIN_TIME_SENTINEL}L AS moment", "version AS newest"
    )
    timeline = union_all(order_events, versions.drop("seq"), latest_versions)

    timeline_keys = (
        orders.versions()
        .select("user_id", lookup_micros)
        .union(versions.select("user_id", "moment"))
    )
    return (
        OrderedGroups(timeline_keys, ["user_id"], "moment")
        .before(timeline, then=max_value("version"), now=max_value("newest"))
        .filter("order_id IS NOT NULL")
        .withColumns(
            {
                "city_then": F.expr("nvl2(order_time, `then`.city, NULL)"),
                "city_now": F.col("now.city"),
            }
        )
        .select(
            "order_id",
            "user_id",
            "order_time",
            "total_amount",
            "city_then",
            rules.city_tier("city_then").alias("tier_then"),
            "city_now",
            rules.city_tier("city_now").alias("tier_now"),
        )
    )
