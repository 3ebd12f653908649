"""Serving table lookups and reconciliation against the source."""

import operator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.functions.compare import differing_field_names
from orderstrata.operators.changelog import ChangingTable, is_delete
from orderstrata.operators.unions import union_all
from orderstrata.plans.detail import clean_orders
from orderstrata.plans.wide import wide_orders
from orderstrata.schemas import SERVING_ORDERS

_AUDIT_COLUMNS = ("processed_time", "updated_at")
_CONTENT_COLUMNS = [
    name for name in SERVING_ORDERS.value_columns if name not in _AUDIT_COLUMNS
]


@dataclass(frozen=True)
class Lookups:
    """Independent lookups against the serving table. Fields left as ``None`` are skipped."""

    order_id: int | None = None
    user_id: int | None = None
    status: str | None = None
    category: str | None = None
    city: str | None = None
    ordered_between: tuple[datetime, datetime] | None = None

    def conditions(self) -> dict[str, Column]:
        """Return the filter conditions keyed by lookup name. The time range is start-inclusive and end-exclusive."""
        equality_filters = {
            "order": ("order_id", self.order_id),
            "user": ("user_id", self.user_id),
            "status": ("order_status", self.status),
            "category": ("product_category", self.category),
            "city": ("city", self.city),
        }
        conditions = {
            name: F.col(column) == value
            for name, (column, value) in equality_filters.items()
            if value is not None
        }
        if self.ordered_between:
            start, end = map(times.timestamp, self.ordered_between)
            conditions["time"] = (F.col("order_time") >= start) & (
                F.col("order_time") < end
            )
        return conditions


def run_lookups(serving: DataFrame, lookups: Lookups) -> DataFrame:
    """Run all lookups in a single scan with predicate pushdown. Return one row per lookup and matching order."""
    conditions = lookups.conditions()
    if not conditions:
        raise ValueError("Give at least one lookup value")
    matched_lookups = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    output_columns = "order_id user_id username city product_name product_category total_amount order_status order_time"
    return serving.filter(reduce(operator.or_, conditions.values())).select(
        F.explode(matched_lookups).alias("lookup"), *output_columns.split()
    )


def get_latest_processed(
    serving: DataFrame, limit: int, order_id: int | None = None
) -> DataFrame:
    """Return the ``limit`` most recently processed rows. Null timestamps sort first because they need investigation."""
    if order_id is not None:
        serving = serving.filter(F.col("order_id") == order_id)
    position = F.expr(
        "row_number() OVER (ORDER BY processed_time DESC NULLS FIRST, order_id) AS position"
    )
    output_columns = [
        "order_id",
        "username",
        "city",
        "product_name",
        "total_amount",
        "order_status",
    ]
    return (
        serving.orderBy(F.desc_nulls_first("processed_time"), "order_id")
        .limit(limit)
        .select(
            position,
            *output_columns,
            times.format_timestamp("processed_time").alias("processed_time")
        )
    )


def _find_mismatches(
    orders: DataFrame, users: DataFrame, serving: DataFrame
) -> DataFrame:
    """Return the ``expected`` and ``served`` structs for each mismatched order. A missing side is null."""
    content_struct = F.struct(*_CONTENT_COLUMNS)
    expected = wide_orders(clean_orders(orders), users, like=orders).select(
        "order_id", content_struct.alias("expected")
    )
    joined = expected.join(
        serving.select("order_id", content_struct.alias("served")), "order_id", "full"
    )
    return joined.filter("expected IS DISTINCT FROM served")


def compute_corrections(
    orders: DataFrame,
    users: DataFrame,
    serving: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute the upserts and deletes (flagged ``is_deleted``) that sync the serving table with the source."""
    mismatches = _find_mismatches(orders, users, serving)
    corrections = mismatches.selectExpr(
        "order_id", "expected.*", "expected IS NULL AS is_deleted"
    )
    return corrections.withColumns(
        dict.fromkeys(_AUDIT_COLUMNS, times.processing_time(as_of))
    )


def reconcile(orders: DataFrame, users: DataFrame, serving: DataFrame) -> DataFrame:
    """Compare the serving table with the source and return the missing, extra and stale orders."""
    mismatch_type = F.expr(
        "CASE WHEN served IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra' ELSE 'stale' END"
    )
    return _find_mismatches(orders, users, serving).select(
        "order_id",
        mismatch_type.alias("problem"),
        F.when(
            mismatch_type == "stale",
            differing_field_names("expected", "served", _CONTENT_COLUMNS),
        ).alias("differing_columns"),
        F.expr("expected.total_amount AS expected_amount"),
        F.expr("served.total_amount AS served_amount"),
    )


def _get_flagged_versions(orders: ChangingTable) -> DataFrame:
    return orders.versions().withColumns(
        {"is_tombstone": is_delete(), "is_clean": ~is_delete() & rules.is_valid_order()}
    )


def trace_order_layers(orders: ChangingTable, serving: DataFrame) -> DataFrame:
    """Count each order's records in every layer of the serving chain and report the first layer missing the order."""
    ods_records = (
        _get_flagged_versions(orders)
        .select("order_id", "seq", "is_tombstone", "is_clean")
        .distinct()
    )
    records = union_all(ods_records, serving.select("order_id"))
    return (
        records.groupBy("order_id")
        .agg(
            F.expr("count(seq) AS ods_records"),
            F.expr("count_if(is_tombstone) AS ods_tombstones"),
            F.expr("count_if(is_clean) AS dwd_records"),
            F.expr("least(count_if(is_clean), 1) AS wide_rows"),
            F.expr("count_if(seq IS NULL) AS serving_rows"),
        )
        .selectExpr(
            "*",
            "CASE 0 WHEN ods_records THEN 'ODS' WHEN dwd_records THEN 'DWD' WHEN serving_rows THEN 'SERVING' END"
            " AS first_missing_layer",
        )
    )


def find_replay_drift(orders: ChangingTable) -> DataFrame:
    """Find orders that are still served although they have since been deleted or invalidated in the source."""
    latest_versions = (
        _get_flagged_versions(orders)
        .groupBy("order_id")
        .agg(
            F.expr(
                "max_by(struct(seq, order_status, total_amount), IF(is_clean, seq, NULL)) AS served"
            ),
            F.expr("max_by(struct(seq, change_time, is_tombstone), seq) AS last"),
        )
    )
    return latest_versions.filter("served.seq < last.seq").selectExpr(
        "order_id",
        "IF(last.is_tombstone, 'deleted', 'invalidated') AS cause",
        "served.seq AS served_seq",
        "served.order_status AS served_status",
        "served.total_amount AS served_amount",
        "last.seq AS last_seq",
        "last.change_time AS last_change_time",
    )
