"""Parse and route CDC envelopes: JSON with before/after row images, source table, operation and commit time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderstrata.functions.json_records import (
    RAW_STRING_FORMAT,
    ROW_IMAGE_FORMAT,
    decode,
    epoch_millis_to_timestamp_sql,
    variant_to_integer_sql,
)
from orderstrata.schemas import ORDERS, USERS, TableSpec, schema

CAPTURED_TABLES = {"orders": ORDERS, "users": USERS}
SKIPPED, REJECTED = "skipped", "rejected"

# Accept any JSON in these fields so that irrelevant envelopes are not treated as malformed.
_ENVELOPE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("before", "after", "op")]
)


def change_log_schema(spec: TableSpec) -> StructType:
    return schema(
        "seq op change_time before after", before=spec.schema, after=spec.schema
    )


def _effective_image_sql(prefix: str = "") -> str:
    """Return SQL that selects the before image for deletes and the after image for all other operations."""
    return f"IF(op = 'd', {prefix}before, {prefix}after)"


def _parse_body_field(name: str, data_type: str) -> Column:
    """Parse one body field in isolation so errors in other fields cannot affect it. Return null on a type mismatch."""
    return F.from_json("body", f"{name} {data_type}")[name]


def route_envelopes(feed: DataFrame) -> DataFrame:
    """Decode each ``body`` and assign its ``route``: a captured table, skipped or rejected.

    Heartbeats, uncaptured tables and unsupported operations are skipped. Malformed JSON is rejected, as are changes
    whose effective row image is missing, unparseable or has no id. Only rejected records retain their body. Each
    table has its own typed image columns, such as ``orders_before``, which are null if the image cannot be parsed.
    """
    envelopes = decode(
        feed, "body", _ENVELOPE_SCHEMA, RAW_STRING_FORMAT, "envelope"
    ).withColumns(
        {
            "source_table": _parse_body_field("source", "struct<table: string>")[
                "table"
            ],
            "op": F.col("envelope.op"),
            "ts_ms": _parse_body_field("ts_ms", "variant"),
        }
    )
    is_row_change = F.col("source_table").isin(*CAPTURED_TABLES) & F.expr(
        "op IN ('r', 'c', 'u', 'd')"
    )
    image_columns = []
    for table, spec in CAPTURED_TABLES.items():
        for side in ("before", "after"):
            is_object = _parse_body_field(
                side, f"struct<{spec.id}: string>"
            ).isNotNull()
            image_json = F.when(
                is_row_change & (F.col("source_table") == table) & is_object,
                F.col(f"envelope.{side}"),
            )
            image_columns.append(f"{table}_{side}")
            envelopes = decode(
                envelopes.withColumn("image", image_json),
                "image",
                spec.schema,
                ROW_IMAGE_FORMAT,
                image_columns[-1],
            )

    has_id = " OR ".join(
        f"{_effective_image_sql(table + '_')}.{spec.id} IS NOT NULL"
        for table, spec in CAPTURED_TABLES.items()
    )
    route = (
        F.when(F.expr("body IS NOT NULL AND envelope IS NULL"), REJECTED)
        .when(is_row_change, F.expr(f"IF({has_id}, source_table, '{REJECTED}')"))
        .otherwise(SKIPPED)
    )
    return envelopes.withColumn("route", route).selectExpr(
        "seq",
        "route",
        "op",
        f"{epoch_millis_to_timestamp_sql(variant_to_integer_sql('ts_ms', 'BIGINT'))} AS change_time",
        *image_columns,
        f"IF(route = '{REJECTED}', body, NULL) AS body",
    )


def get_table_changes(routed_envelopes: DataFrame, table: str) -> DataFrame:
    """Return the typed change log of one captured table, with before and after images."""
    return routed_envelopes.filter(F.col("route") == table).selectExpr(
        "seq",
        "op",
        "change_time",
        f"{table}_before AS before",
        f"{table}_after AS after",
    )


def flatten_changes(change_log: DataFrame) -> DataFrame:
    """Flatten the effective row image into top-level columns, as ``ChangingTable`` expects."""
    return change_log.selectExpr(
        "seq", "op", "change_time", f"inline(array({_effective_image_sql()}))"
    )
