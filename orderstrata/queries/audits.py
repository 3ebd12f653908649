"""Data quality audits of the input feeds and their impact on the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators.unions import tagged_union
from orderstrata.plans import audits, history
from orderstrata.schemas import ORDERS, USERS
from orderstrata.sources.shop import Shop


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, duplicate, tombstone, malformed and keyless records per topic, shard and day."""
    reader = Shop(spark, data_dir)
    return tagged_union(
        orders=audits.topic_health(reader.spread_table("order_topic"), ORDERS.schema),
        users=audits.topic_health(reader.spread_table("user_topic"), USERS.schema),
    ).withColumnRenamed("feed", "topic")


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, latency, duplicates and out-of-order records per change feed and hour."""
    reader = Shop(spark, data_dir)
    return tagged_union(
        orders=audits.delivery_report(reader.orders()),
        users=audits.delivery_report(reader.users()),
    )


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order changes that reveal an earlier change is missing from the CDC log."""
    return audits.find_change_log_gaps(Shop(spark, data_dir).orders())


def changed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates in both feeds by set of changed columns, including no-op updates."""
    reader = Shop(spark, data_dir)
    return tagged_union(
        orders=audits.count_changed_columns(reader.orders()),
        users=audits.count_changed_columns(reader.users()),
    )


def orders_ahead_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new orders that arrived before their user record, and how long they were served with a placeholder buyer."""
    reader = Shop(spark, data_dir)
    return audits.find_early_arriving_orders(
        reader.table("order_changes"), reader.users()
    )


def user_change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of the wide orders that the join re-emitted for each user change."""
    reader = Shop(spark, data_dir)
    return history.compute_user_change_fanout(
        reader.orders(), reader.table("user_changes")
    )


def unmapped_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories, statuses, cities and phone prefixes that have no mapping in the business rules."""
    reader = Shop(spark, data_dir)
    return audits.find_unmapped_values(
        reader.orders().current(), reader.users().current()
    )
