"""Lake architecture: one table per entity, with the four layers exposed as views."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules
from orderstrata.operators.ordered import OrderedGroups
from orderstrata.operators.ranking import with_rank
from orderstrata.operators.unions import tagged_union, union_all
from orderstrata.plans.detail import coded_orders, coded_users
from orderstrata.plans.summary import compute_lake_metrics, build_lake_summary
from orderstrata.schemas import (
    CODED_ORDERS,
    CODED_USERS,
    LAKE_ORDERS,
    LAKE_USERS,
    ORDERS,
    USERS,
    TableSpec,
)

RAW_LAYER, DETAIL_LAYER = "ODS", "DWD"
DATA_VERSION = 1


def is_raw() -> Column:
    """Match raw-layer rows, including those imported without a ``data_layer``."""
    return F.expr(f"data_layer IS NULL OR data_layer = '{RAW_LAYER}'")


def to_lake_orders(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the lake's detail-layer codes and metadata. The caller is responsible for filtering out invalid orders."""
    return _with_lake_metadata(coded_orders(orders, as_of))


def to_lake_users(users: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Drop users with a null id and add the lake's detail-layer attributes and metadata."""
    return _with_lake_metadata(coded_users(users.filter("user_id IS NOT NULL"), as_of))


def _with_lake_metadata(df: DataFrame) -> DataFrame:
    metadata = {"data_layer": F.lit(DETAIL_LAYER), "data_version": F.lit(DATA_VERSION)}
    return (
        df.drop("process_time")
        .withColumnRenamed("dwd_insert_time", "process_time")
        .withColumns(metadata)
    )


def with_order_ranks(orders: DataFrame) -> DataFrame:
    """Rank orders by amount within their date, and within their date and raw category."""
    date_groups = OrderedGroups(orders, ["order_date"], "total_amount")
    ranked_orders = with_rank(orders, date_groups, "daily_order_rank")
    return with_rank(
        ranked_orders,
        date_groups.subgroups(orders, "product_category"),
        "category_order_rank",
    )


def build_order_lake(
    current_orders: DataFrame,
    as_of: datetime | None = None,
    imported_rows: DataFrame | None = None,
) -> DataFrame:
    """Build the order lake table by upserting valid orders into ``imported_rows``, if provided."""
    upserts = to_lake_orders(current_orders.filter(rules.is_valid_order()), as_of)
    return _upsert_over_imported(imported_rows, upserts, LAKE_ORDERS)


def build_user_lake(
    current_users: DataFrame,
    as_of: datetime | None = None,
    imported_rows: DataFrame | None = None,
) -> DataFrame:
    """Build the user lake table by upserting users into ``imported_rows``, if provided."""
    return _upsert_over_imported(
        imported_rows, to_lake_users(current_users, as_of), LAKE_USERS
    )


def _upsert_over_imported(
    imported_rows: DataFrame | None, upserts: DataFrame, spec: TableSpec
) -> DataFrame:
    upserts = upserts.selectExpr(*spec.columns, "seq", "false AS is_early")
    if imported_rows is None:
        return upserts
    return union_all(
        upserts,
        imported_rows.join(upserts, spec.id, "left_anti").selectExpr(
            "*", "0L AS seq", "true AS is_early"
        ),
    )


def filter_detail_rows(lake_table: DataFrame) -> DataFrame:
    """Return the detail-layer rows of either lake table."""
    return lake_table.filter(f"data_layer = '{DETAIL_LAYER}'").withColumnRenamed(
        "process_time", "dwd_insert_time"
    )


def layers(orders: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Return the raw and detail views of both lake tables, plus the derived summary and metrics views."""
    detail_orders = filter_detail_rows(orders).selectExpr(*CODED_ORDERS.columns)
    detail_users = filter_detail_rows(users).selectExpr(*CODED_USERS.columns)
    summary = build_lake_summary(detail_orders, detail_users)
    return {
        "ods_orders": orders.filter(is_raw()).selectExpr(*ORDERS.columns),
        "ods_users": users.filter(is_raw()).selectExpr(*USERS.columns),
        "dwd_orders": detail_orders,
        "dwd_users": detail_users,
        "dws_summary": summary,
        "ads_metrics": compute_lake_metrics(summary),
    }


def union_lake_rows(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Union both lake tables, tagging each row with its layer view and source version."""
    layer_view = F.when(is_raw(), "ods").when(
        F.col("data_layer") == DETAIL_LAYER, "dwd"
    )
    order_only_columns = [
        name for name in ORDERS.value_columns if name not in USERS.value_columns
    ]
    return tagged_union(orders=orders, users=users).select(
        F.col("feed").alias("lake"),
        F.coalesce("order_id", "user_id").alias("row_id"),
        layer_view.alias("layer_view"),
        F.expr("IF(is_early, NULL, seq) AS version_seq"),
        *order_only_columns,
        "order_date",
        *USERS.value_columns,
        "data_layer",
        "process_time",
        "data_version",
    )
