"""Reconcile the stored layers of a serving pipeline against its raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.rules import is_valid_order
from orderstrata.operators.joins import salted_join

_LAGGING_LAYER = """CASE
    WHEN dwd_records < valid_records THEN 'DWD'
    WHEN wide_seq IS DISTINCT FROM due_seq OR wide_user_seq IS DISTINCT FROM due_user_seq THEN 'WIDE'
    WHEN served_seq IS DISTINCT FROM wide_seq OR served_user_seq IS DISTINCT FROM wide_user_seq THEN 'SERVING' END"""


def audit_layers(
    raw_orders: DataFrame,
    raw_users: DataFrame,
    detail_orders: DataFrame,
    wide_orders: DataFrame,
    served_orders: DataFrame,
) -> DataFrame:
    """Report record counts, published versions and the first lagging layer for each order in the raw layer.

    The first four inputs are decoded logs, of which only ``raw_orders`` includes tombstones. ``served_orders`` has the
    ``order_seq`` and ``user_seq`` of each served row. Comparing record counts also detects records lost mid-log.
    """
    raw_versions = raw_orders.select(
        "order_id", "seq", "user_id", is_valid_order().alias("is_valid")
    ).distinct()
    detail_versions = detail_orders.selectExpr(
        "order_id", "seq", "true AS is_cleaned"
    ).distinct()
    order_stats = (
        raw_versions.join(detail_versions, ["order_id", "seq"], "left")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS ods_records"),
            F.expr("count_if(is_valid) AS valid_records"),
            F.expr("count_if(is_valid AND is_cleaned) AS dwd_records"),
            F.expr("max(IF(is_valid, seq, NULL)) AS due_seq"),
            F.expr("max_by(user_id, IF(is_valid, seq, NULL)) AS user_id"),
        )
    )
    latest_user_versions = raw_users.groupBy("user_id").agg(
        F.max("seq").alias("due_user_seq")
    )
    wide_versions = wide_orders.groupBy("order_id").agg(
        F.max_by("order_seq", "seq").alias("wide_seq"),
        F.max_by("user_seq", "seq").alias("wide_user_seq"),
    )
    served_versions = served_orders.selectExpr(
        "order_id", "order_seq AS served_seq", "user_seq AS served_user_seq"
    )
    audit_rows = order_stats.join(wide_versions, "order_id", "left").join(
        served_versions, "order_id", "left"
    )
    return (
        salted_join(
            audit_rows,
            latest_user_versions,
            "user_id",
            "left",
            spread_by="order_id",
            like=raw_orders,
        )
        .withColumn("lagging_layer", F.expr(_LAGGING_LAYER))
        .drop("user_id", "due_seq", "due_user_seq")
    )
