"""Validate back-office writes to the order table in bulk, matching the database's row-by-row constraint checks.

Each write has a ``write_id`` that defines its execution order, a ``write_time``, an ``order_id`` and a JSON ``payload``
of the columns it sets. An omitted column is treated differently from an explicit null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.json_records import decode
from orderstrata.operators.joins import salted_join
from orderstrata.plans.constraints import SOURCE_ORDER_CONSTRAINTS, TOO_LONG
from orderstrata.schemas import ORDER_PAYLOAD, ORDERS

ACCEPTED = "accepted"

# Column defaults of the order table, as SQL expressions evaluated against a write.
DEFAULTS = {
    "quantity": "1",
    "order_status": "'PENDING'",
    "order_time": "write_time",
    "updated_at": "write_time",
}

# The database sets updated_at automatically on every update.
_UPDATABLE_COLUMNS = [name for name in ORDERS.value_columns if name != "updated_at"]


def _decode_writes(writes: DataFrame, kind: str) -> DataFrame:
    """Decode writes of one kind into ``row``, with a ``given`` struct flagging the fields present in the payload."""
    presence_sql = ", ".join(
        f"array_contains(names, '{name}') AS {name}"
        for name in ORDER_PAYLOAD.fieldNames()
    )
    return (
        decode(writes.filter(F.col("kind") == kind), "payload", ORDER_PAYLOAD)
        .selectExpr(
            "*",
            "row IS NOT NULL AS readable",
            "nvl2(row, json_object_keys(payload), NULL) AS names",
        )
        .selectExpr("* EXCEPT (names)", f"struct({presence_sql}) AS given")
    )


def _get_rejection_reason(null_checks: Iterable[str]) -> Column:
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.expr(" OR ".join(null_checks)), "null_value")
        .when(SOURCE_ORDER_CONSTRAINTS.breaks(TOO_LONG), TOO_LONG)
    )


def apply_insert_defaults(writes: DataFrame) -> DataFrame:
    """Expand each insert into order columns, applying defaults for omitted fields.

    Adds ``readable``, the ``defaulted_fields`` count and ``fault``, the row-level validation error, if any.
    """
    value_exprs = [
        f"IF(given.{name}, row.{name}, {DEFAULTS.get(name, 'NULL')}) AS {name}"
        for name in ORDERS.value_columns
    ]
    default_count_sql = " + ".join(f"int(NOT given.{name})" for name in DEFAULTS)
    return (
        _decode_writes(writes, "insert")
        .selectExpr("*", *value_exprs, f"{default_count_sql} AS defaulted_fields")
        .withColumn(
            "fault",
            _get_rejection_reason(
                f"{name} IS NULL" for name in SOURCE_ORDER_CONSTRAINTS.required
            ),
        )
        .drop("row", "given")
    )


def validate_inserts(inserts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a ``verdict`` to ``apply_insert_defaults`` output, accepting the first valid insert for each unused id."""
    accepted_inserts = (
        inserts.filter("fault IS NULL")
        .groupBy("order_id")
        .agg(F.min("write_id").alias("write_id"))
        .join(orders, "order_id", "left_anti")
        .selectExpr("write_id", f"'{ACCEPTED}' AS verdict")
    )
    validated_inserts = inserts.join(accepted_inserts, "write_id", "left")
    return validated_inserts.withColumn(
        "verdict", F.expr("coalesce(fault, verdict, 'duplicate_key')")
    )


def validate_updates(writes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each update with its ``verdict``, the decoded ``row`` and the ``given`` field-presence flags."""
    null_checks = (
        f"(given.{name} AND row.{name} IS NULL)"
        for name in SOURCE_ORDER_CONSTRAINTS.required
        if name in _UPDATABLE_COLUMNS
    )
    updates = _decode_writes(writes, "update").withColumn(
        "fault", _get_rejection_reason(null_checks)
    )
    existing_orders = orders.selectExpr("order_id", f"'{ACCEPTED}' AS verdict")
    validated_updates = salted_join(
        updates, existing_orders, "order_id", "left", spread_by="write_id", like=writes
    )
    return validated_updates.withColumn(
        "verdict", F.expr("nvl2(verdict, coalesce(fault, verdict), 'unknown_order')")
    )


def apply_order_updates(orders: DataFrame, validated_updates: DataFrame) -> DataFrame:
    """Apply accepted updates and return the final state of the affected orders, with their ``applied_writes`` count.

    No update depends on the result of an earlier one, so each column takes the last value provided for it.
    """
    latest_value_exprs = [
        F.expr(
            f"max_by(struct(row.{name} AS value), IF(given.{name}, write_id, NULL)) AS new_{name}"
        )
        for name in _UPDATABLE_COLUMNS
    ]
    merged_updates = (
        validated_updates.filter(F.col("verdict") == ACCEPTED)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("writes"),
            F.max_by("write_time", "write_id").alias("last_write_time"),
            *latest_value_exprs,
        )
    )
    return orders.join(merged_updates, "order_id").selectExpr(
        "order_id",
        *[
            f"nvl2(new_{name}, new_{name}.value, {name}) AS {name}"
            for name in _UPDATABLE_COLUMNS
        ],
        "last_write_time AS updated_at",
        "applied_writes + writes AS applied_writes",
    )
