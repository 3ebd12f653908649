"""Data quality checks on warehouse output: completeness, freshness and consistency between the two architectures.

Serving table checks read the ``serving_orders`` input table, or the serving chain's table if ``warehouse`` is given.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.jobs.exports import export_sorted, write_versioned_batch
from orderstrata.jobs.maintenance import repair_serving
from orderstrata.operators.unions import tagged_union
from orderstrata.plans import constraints, latency, migration, serving
from orderstrata.queries import RUN_CLOCK
from orderstrata.schemas import ORDERS, SERVING_ORDERS, USERS
from orderstrata.session import resolve_work_folder
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.logs import INITIAL_LOAD
from orderstrata.sources.shop import Shop
from orderstrata.streaming.chains import ServingChain
from orderstrata.streaming.freshness import run_freshness_check
from orderstrata.streaming.inboxes import Inboxes

# Simulated stalls for the audit: each stage stops consuming records that arrive at or after the given time.
DRILL_STALLS = {
    datetime(2024, 1, 13): "serving_orders",
    datetime(2024, 1, 14): "wide_orders",
    datetime(2024, 1, 15): "dwd_orders",
}


def migration_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metric row counts per date between the layered and lake architectures."""
    shop = Shop(spark, data_dir)
    layered_metrics, lake_metrics = migration.compute_layered_and_lake_metrics(
        shop.orders().current(), shop.users().current()
    )
    return migration.compare_row_counts(layered_metrics, lake_metrics)


def migration_metric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layered and lake metrics side by side, with a comparison result for each row."""
    shop = Shop(spark, data_dir)
    layered_metrics, lake_metrics = migration.compute_layered_and_lake_metrics(
        shop.orders().current(), shop.users().current()
    )
    return migration.compare_metrics(layered_metrics, lake_metrics)


def order_layer_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every order through the serving chain, and report the first layer it is missing from."""
    shop = Shop(spark, data_dir)
    return serving.trace_order_layers(shop.orders(), shop.table("serving_orders"))


def append_replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale orders that the serving chain retains after the source deleted them or zeroed out their amount."""
    return serving.find_replay_drift(Shop(spark, data_dir).orders())


def stored_layer_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Trace every order through a serving chain's persisted layers, and report the first layer missing a change.

    If ``warehouse`` is omitted, run a new chain and simulate its stages stalling one after another.
    """
    chain = ServingChain(spark, resolve_work_folder(spark, warehouse), RUN_CLOCK)
    if warehouse is None:
        shop = Shop(spark, data_dir)
        inboxes = Inboxes(
            f"{chain.path}/inbox", orders=shop.orders(), users=shop.users()
        )
        for start_time, end_time in pairwise([None, *DRILL_STALLS, None]):
            chain.paused = DRILL_STALLS.get(start_time)
            inboxes.deliver(start_time, end_time)
            chain.run(*inboxes.live_tables())
    return chain.audit()


def _load_serving_table(shop: Shop, warehouse: str | None) -> DataFrame:
    return (
        shop.table("serving_orders")
        if warehouse is None
        else ServingChain(shop.spark, warehouse).served()
    )


def _load_source_tables(shop: Shop, warehouse: str | None) -> list[DataFrame]:
    """Load the orders and users to reconcile against: the snapshots, or the current rows if ``warehouse`` is given."""
    return [
        table.snapshot if warehouse is None else table.current()
        for table in (shop.orders(), shop.users())
    ]


def source_serving_reconcile(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return orders that differ between the serving table and the source, with the mismatched columns."""
    shop = Shop(spark, data_dir)
    return serving.reconcile(
        *_load_source_tables(shop, warehouse), _load_serving_table(shop, warehouse)
    )


def serving_table_repair(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = RUN_CLOCK,
    warehouse: str | None = None,
) -> DataFrame:
    """Repair rows that differ from the source, in a copy of the serving table or in a stopped warehouse's table."""
    shop = Shop(spark, data_dir)
    if warehouse is None:
        table = KeyedTable(spark, resolve_work_folder(spark, target), SERVING_ORDERS)
        table.write(INITIAL_LOAD, shop.table("serving_orders"))
    else:
        table = ServingChain(spark, warehouse).stopped_table()
    repair_serving(table, *_load_source_tables(shop, warehouse), as_of)
    return table.read()


def source_orders_sorted_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the source orders sorted by ID with row numbers, as a baseline for later comparisons."""
    orders = Shop(spark, data_dir).table("source_orders")
    export_df = orders.select(
        "order_id", "user_id", "product_name", "order_status", "order_time"
    )
    return export_sorted(export_df, "order_id", resolve_work_folder(spark, target))


def serving_constraint_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine topic records that violate the serving table's constraints, and list each failing column."""
    shop = Shop(spark, data_dir)
    orders = shop.spread_table("order_topic")
    users = shop.spread_table("user_topic")
    invalid_records = tagged_union(
        orders=constraints.find_invalid_records(
            orders, ORDERS.schema, constraints.SERVING_ORDER_CONSTRAINTS
        ),
        users=constraints.find_invalid_records(
            users, USERS.schema, constraints.SERVING_USER_CONSTRAINTS
        ),
    )
    return write_versioned_batch(
        invalid_records, resolve_work_folder(spark, target)
    ).selectExpr("feed AS topic", "seq", "inline(reasons)")


def serving_filtered_lookup(
    spark: SparkSession,
    data_dir: str,
    lookups: serving.Lookups | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Look up served orders. By default, run each lookup type once, using the highest order ID and lowest user ID."""
    serving_orders = _load_serving_table(Shop(spark, data_dir), warehouse)
    if lookups is None:
        order_id, user_id = serving_orders.agg(
            F.max("order_id"), F.min("user_id")
        ).first()
        singles_day = datetime(2023, 11, 11), datetime(2023, 11, 12)
        lookups = serving.Lookups(
            order_id, user_id, "SHIPPED", "办公用品", "杭州", singles_day
        )
    return serving.run_lookups(serving_orders, lookups)


def latest_processed_orders(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    order_id: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the most recently processed rows in the serving table, as a quick liveness check."""
    return serving.get_latest_processed(
        _load_serving_table(Shop(spark, data_dir), warehouse), count, order_id
    )


def order_latency_grades(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute and grade each served order's latency from placement to join."""
    return latency.grade_latencies(
        _load_serving_table(Shop(spark, data_dir), warehouse)
    )


def serving_performance_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return a single row with the serving table's size, average latency and latency grade."""
    return latency.summarize_performance(
        _load_serving_table(Shop(spark, data_dir), warehouse)
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily p50, p90 and p99 latency, for monitoring tail latency."""
    return latency.compute_daily_percentiles(
        _load_serving_table(Shop(spark, data_dir), warehouse)
    )


def live_freshness_check(
    spark: SparkSession, data_dir: str, target: str | None = None, deliveries: int = 5
) -> DataFrame:
    """Replay all changes into a running serving chain, and measure and grade their latency to each layer.

    Changes are sent in arrival order in ``deliveries`` batches. Latencies are wall-clock times and vary between runs.
    """
    shop = Shop(spark, data_dir)
    return run_freshness_check(
        shop.orders(), shop.users(), resolve_work_folder(spark, target), deliveries
    )
