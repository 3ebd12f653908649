"""Data quality audits for source feeds: duplicates, latency, missing changes and unmapped values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstrata.functions import rules, times
from orderstrata.functions.compare import differing_field_names, any_field_differs
from orderstrata.functions.json_records import decode
from orderstrata.operators.changelog import (
    ChangingTable,
    first_inserts,
    group_in_log_order,
    is_delete,
)
from orderstrata.operators.joins import salted_join
from orderstrata.operators.ordered import OrderedGroups, adjacent_row, min_value
from orderstrata.operators.unions import union_all


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``deliveries``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("deliveries"))


def topic_health(records: DataFrame, schema: StructType) -> DataFrame:
    """Count total deliveries and distinct records by type for each shard and day."""
    classified = decode(records, "record_value", schema).selectExpr(
        "seq",
        "shard",
        "date(append_time) AS day",
        "record_key IS NULL AS is_keyless",
        "record_value IS NULL AS is_tombstone",
        "row IS NOT NULL AS is_readable",
    )
    return (
        _deduplicate_with_counts(classified)
        .groupBy("shard", times.date_key("day").alias("append_date"))
        .agg(
            F.expr("sum(deliveries) AS delivered_rows"),
            F.expr("count(*) AS records"),
            F.expr("count_if(is_tombstone) AS tombstones"),
            F.expr("count_if(is_readable) AS readable"),
            F.expr("count_if(NOT is_tombstone AND NOT is_readable) AS unreadable"),
            F.expr("count_if(is_keyless) AS keyless"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
        )
    )


def delivery_report(table: ChangingTable) -> DataFrame:
    """Report throughput, duplicates, latency and out-of-order arrivals within a key for each commit hour."""
    key = table.spec.id
    changes = _deduplicate_with_counts(
        table.changes.select(key, "seq", "op", "change_time", "arrival_time")
    )
    return (
        OrderedGroups(table.changes, [key], "seq")
        .after(changes, first_later_arrival=min_value("arrival_time"))
        .withColumn("delay", times.micros_between("change_time", "arrival_time"))
        .groupBy(times.hour_start("change_time").alias("change_hour"))
        .agg(
            F.expr("sum(deliveries) AS delivered_rows"),
            F.expr("count(*) AS changes"),
            F.expr("count_if(op = 'c') AS inserts"),
            F.expr("count_if(op = 'u') AS updates"),
            F.expr("count_if(op = 'd') AS deletes"),
            F.expr("count_if(first_later_arrival < arrival_time) AS overtaken"),
            F.expr(f"avg(delay) / {times.MICROS_PER_SECOND} AS avg_delay_seconds"),
            F.expr(f"max(delay) / {times.MICROS_PER_SECOND} AS max_delay_seconds"),
        )
    )


def find_change_log_gaps(table: ChangingTable) -> DataFrame:
    """Find changes that are inconsistent with the previous version, indicating a missing change in between."""
    key = table.spec.id
    value_cols = table.spec.value_columns
    versions = union_all(table.snapshot_versions(), table.changes.drop("arrival_time"))
    lagged = group_in_log_order(table.changes, [key]).before(
        versions, previous=adjacent_row("seq", "op", *value_cols)
    )

    row_exists = "coalesce(previous.op <> 'd', false)"
    problem = (
        F.when(F.expr(f"op = 'c' AND {row_exists}"), "insert_of_existing")
        .when(F.expr(f"op IN ('u', 'd') AND NOT {row_exists}"), "missing_row")
        .when(
            F.expr("op IN ('u', 'd')")
            & any_field_differs("before_image", "previous", value_cols),
            "image_mismatch",
        )
    )
    return (
        lagged.withColumn(
            "before_image",
            F.when(is_delete(), F.struct(*value_cols)).otherwise(F.col("old_row")),
        )
        .select(
            "seq",
            key,
            "op",
            problem.alias("problem"),
            F.expr("previous.seq AS previous_seq"),
        )
        .filter("problem IS NOT NULL")
    )


def count_changed_columns(table: ChangingTable) -> DataFrame:
    """Count updates and distinct keys for each combination of changed columns, ignoring ``updated_at``."""
    value_cols = [name for name in table.spec.value_columns if name != "updated_at"]
    return (
        table.changes.filter("op = 'u' AND old_row IS NOT NULL")
        .withColumn("new_row", F.struct(*value_cols))
        .select(
            "seq",
            table.spec.id,
            differing_field_names("old_row", "new_row", value_cols).alias(
                "changed_columns"
            ),
        )
        .distinct()
        .groupBy("changed_columns")
        .agg(
            F.count("*").alias("updates"),
            F.count_distinct(table.spec.id).alias("distinct_ids"),
        )
    )


def find_early_arriving_orders(
    order_changes: DataFrame, users: ChangingTable
) -> DataFrame:
    """Find new orders that arrived before their user record, and how long they showed placeholder values."""
    new_orders = first_inserts(order_changes, ["order_id"]).selectExpr(
        "order_id", "user_id", "arrival_time AS order_arrival_time"
    )
    user_arrivals = users.changes.filter(~is_delete()).selectExpr(
        "user_id", "arrival_time", "false AS in_snapshot"
    )
    first_seen = (
        union_all(
            user_arrivals, users.snapshot.selectExpr("user_id", "true AS in_snapshot")
        )
        .groupBy("user_id")
        .agg(
            F.min("arrival_time").alias("user_arrival_time"),
            F.bool_or("in_snapshot").alias("in_snapshot"),
        )
    )
    wait_seconds = (
        times.micros_between("order_arrival_time", "user_arrival_time")
        / times.MICROS_PER_SECOND
    )
    return (
        salted_join(
            new_orders,
            first_seen,
            "user_id",
            "left",
            spread_by="order_id",
            like=order_changes,
        )
        .filter(
            "in_snapshot IS NULL OR (NOT in_snapshot AND user_arrival_time > order_arrival_time)"
        )
        .select(
            "order_id",
            "user_id",
            "order_arrival_time",
            "user_arrival_time",
            wait_seconds.alias("wait_seconds"),
        )
    )


def find_unmapped_values(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Find raw values that fall back to a default code, with each value's share of its table's rows."""
    order_fields = {
        "product_category": (F.col("product_category"), rules.category_name),
        "order_status": (F.col("order_status"), rules.status_code),
    }
    user_fields = {
        "city": (F.col("city"), rules.known_city_tier),
        "phone_prefix": (rules.phone_prefix("phone"), rules.prefix_carrier),
    }
    counts = _unpivot_fields(orders, order_fields).union(
        _unpivot_fields(users, user_fields)
    )
    counts = counts.groupBy("field_name", "raw_value", "is_known").agg(
        F.count("*").alias("row_count")
    )
    # Safe to broadcast: there is only one row per field.
    totals = F.broadcast(
        counts.groupBy("field_name").agg(F.sum("row_count").alias("table_rows"))
    )
    return (
        counts.join(totals, "field_name")
        .filter("is_known IS NOT TRUE")
        .selectExpr(
            "field_name", "raw_value", "row_count", "row_count / table_rows AS share"
        )
    )


def _unpivot_fields(
    df: DataFrame, fields: Mapping[str, tuple[Column, rules.Vocabulary]]
) -> DataFrame:
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            value.alias("raw_value"),
            value.isin(*vocab.codes).alias("is_known"),
        )
        for name, (value, vocab) in fields.items()
    ]
    return df.select(F.inline(F.array(*field_structs)))
