"""Jobs that incrementally maintain the summary (DWS) and metrics (ADS) layers as orders and users change.

Streaming aggregations support neither exact distinct counts nor retractions. Instead, every measure, including
distinct buyers, is a sum over *buyer totals* (``accounts``): partial aggregates per buyer, date and category. A changed
order is subtracted from its old buyer total and added to its new one. The summary then retracts the previous
contributions of the affected buyer totals and adds their current ones. A buyer's other totals are affected only if
the buyer's city level has changed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.functions.decimals import money_sum
from orderstrata.functions.json_records import from_json_record
from orderstrata.functions.rules import is_valid_order
from orderstrata.operators.changelog import is_delete
from orderstrata.operators.joins import null_safe_join
from orderstrata.operators.selection import RowFilter, make_value_filter
from orderstrata.operators.unions import tagged_union, union_all
from orderstrata.plans.detail import coded_orders, coded_users
from orderstrata.plans.summary import (
    compute_layered_metrics,
    build_layered_summary,
    with_growth,
)
from orderstrata.schemas import (
    CODED_ORDERS,
    CODED_USERS,
    GROWTH,
    METRICS,
    SUMMARY,
    TableSpec,
    schema,
)
from orderstrata.session import cached
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.layouts import resolve_buyer_bucketing
from orderstrata.sources.logs import RecordLog
from orderstrata.streaming.job import SnapshotJob, StreamJob
from orderstrata.streaming.wide import JoinState

_ORDERS = CODED_ORDERS.only(
    "user_id", "order_date", "product_category_code", "total_amount", "is_weekend"
)
_USERS = CODED_USERS.only("city_level")
_TOTALS = SUMMARY.only("order_count", "unique_users", "weekend_orders").plus(
    "priced_orders revenue"
)
_BUYER_TOTALS = TableSpec(
    ("user_id", "order_date", "product_category_code"),
    schema(
        "user_id order_date product_category_code order_count weekend_orders priced_orders revenue"
    ),
    nullable_key=True,
)

DAILY_GROWTH = TableSpec(
    METRICS.key,
    schema(
        "metric_date city_level total_orders total_revenue previous_date growth_rate growth_level",
        growth_rate=GROWTH,
    ),
)


class IncrementalSummary:
    """Maintains the result of ``compute_summary_totals`` for the latest orders and users in the ``totals`` table."""

    def __init__(self, spark: SparkSession, path: str, how: str):
        self.how = how
        self.sides = JoinState(
            KeyedTable(spark, f"{path}/orders", _ORDERS.plus("seq")),
            KeyedTable(spark, f"{path}/users", _USERS.plus("seq")),
        )
        buyer_totals_path, self._buckets = resolve_buyer_bucketing(
            spark, path, "accounts"
        )
        self.accounts = KeyedTable(
            spark, buyer_totals_path, _BUYER_TOTALS, self._buckets
        )
        self.totals = KeyedTable(spark, f"{path}/totals", _TOTALS)

    def merge(self, batch: int, changes: DataFrame) -> None:
        """Apply a ``tagged_union`` of coded orders and users."""
        self.sides.merge(batch, changes)
        orders = self.sides.orders
        users = self.sides.users
        if self.totals.starts_with(batch):
            self.accounts.write(batch, _sum_deltas(_to_deltas(orders.read(batch))))
            self.totals.add(
                batch, self._contributions(self.accounts.read(batch), users.read(batch))
            )
            return

        self._post(batch)
        with cached(self.touched_accounts(batch)) as affected_keys:
            buyer_filter = make_value_filter(affected_keys.select("user_id").distinct())
            key_filter = self._accounts_among(affected_keys)
            previous_df, current_df = (
                self._contributions(
                    self.accounts.lookup(key_filter, version),
                    users.lookup(buyer_filter, version),
                )
                for version in (batch - 1, batch)
            )
            self.totals.add(
                batch,
                union_all(current_df, _negate_measures(previous_df)),
                is_empty="order_count = 0",
            )

    def _post(self, batch: int) -> None:
        """Update the buyer totals by retracting the old versions of the batch's orders and adding the new ones."""
        orders = self.sides.orders
        added_orders = orders.written(batch).filter("NOT is_deleted")
        retracted_orders = orders.overwritten(batch)
        has_nonzero_delta = " OR ".join(
            f"{name} <> 0" for name in _BUYER_TOTALS.value_columns
        )
        with cached(
            _sum_deltas(
                _to_deltas(added_orders), _negate_measures(_to_deltas(retracted_orders))
            ).filter(has_nonzero_delta)
        ) as deltas:
            previous_totals = self.accounts.lookup(
                self._accounts_among(deltas.withColumn("all", F.lit(False))), batch - 1
            )
            self.accounts.write(
                batch,
                _sum_deltas(previous_totals, deltas).selectExpr(
                    "*", "order_count = 0 AS is_deleted"
                ),
            )

    def touched_accounts(self, batch: int) -> DataFrame:
        """Return the keys of the buyer totals affected by the batch.

        A buyer whose city level changed gets a row with ``all`` set to true, which matches all of that buyer's totals.
        """
        new_levels = self.sides.users.written(batch).selectExpr(
            "user_id", "IF(is_deleted, NULL, city_level) AS new_level"
        )
        joined_df = new_levels.join(
            self.sides.users.overwritten(batch), "user_id", "left"
        )
        changed_buyers = joined_df.filter(
            "new_level IS DISTINCT FROM city_level"
        ).selectExpr("user_id", "true AS all")
        return union_all(
            self.accounts.written(batch).selectExpr(*_BUYER_TOTALS.key, "false AS all"),
            changed_buyers,
        )

    def _accounts_among(self, keys: DataFrame) -> RowFilter:
        bucket_filter = self._buckets.selection(keys.select("user_id"), exactly=False)
        same_date_and_category = "own.order_date <=> wanted.order_date AND own.product_category_code = wanted.product_category_code"
        join_condition = F.expr(
            f"own.user_id <=> wanted.user_id AND (wanted.all OR {same_date_and_category})"
        )
        return (
            lambda df: bucket_filter(df)
            .alias("own")
            .join(keys.alias("wanted"), join_condition, "left_semi")
        )

    def _contributions(self, buyer_totals: DataFrame, users: DataFrame) -> DataFrame:
        """Return each buyer total's contribution to its summary group. A non-null user ID counts as one distinct buyer."""
        joined_df = buyer_totals.join(
            users.select("user_id", "city_level"), "user_id", self.how
        )
        contributions = joined_df.selectExpr(
            "*",
            "order_date AS stat_date",
            "bigint(user_id IS NOT NULL) AS unique_users",
        )
        return contributions.select(*_TOTALS.columns)


def _to_deltas(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        *_BUYER_TOTALS.key,
        "1L AS order_count",
        "bigint(is_weekend) AS weekend_orders",
        "bigint(total_amount IS NOT NULL) AS priced_orders",
        "coalesce(total_amount, 0) AS revenue",
    )


def _negate_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.negative(name) for name in _TOTALS.value_columns if name in df.columns}
    )


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    return (
        union_all(*deltas)
        .groupBy(*_BUYER_TOTALS.key)
        .sum(*_BUYER_TOTALS.value_columns)
        .toDF(*_BUYER_TOTALS.columns)
    )


def _encode_changes(orders: DataFrame, users: DataFrame, counts: Column) -> DataFrame:
    """Select the coded columns the summary needs. Order versions that fail the ``counts`` predicate become deletes."""
    return tagged_union(
        orders=coded_orders(orders).select(
            "seq", *_ORDERS.columns, (is_delete() | ~counts).alias("is_deleted")
        ),
        users=coded_users(users).select(
            "seq", *_USERS.columns, is_delete().alias("is_deleted")
        ),
    )


class SummaryTableJob(SnapshotJob):
    """Maintains the summary of all current orders directly from the order and user change streams."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summary = IncrementalSummary(spark, path, "left")

    def read(self) -> DataFrame:
        return (
            build_layered_summary(self.summary.totals.read())
            .selectExpr(*SUMMARY.columns)
            .drop("stat_time")
        )

    def prepare(self, orders: DataFrame, users: DataFrame) -> DataFrame:
        return _encode_changes(orders, users, counts=F.lit(True))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.summary.merge(batch, batch_df)


class GrowthJob(SnapshotJob):
    """Maintains daily revenue and growth per city level for valid orders with an order time and a matching user."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summary = IncrementalSummary(spark, f"{path}/state", "inner")
        self.table = KeyedTable(spark, path, DAILY_GROWTH)

    def prepare(self, orders: DataFrame, users: DataFrame) -> DataFrame:
        return _encode_changes(
            orders, users, counts=is_valid_order() & F.isnotnull("order_time")
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.summary.merge(batch, batch_df)
        # A change to one date also affects the next date's growth. There are few rows per date, so recompute all dates.
        daily_totals = (
            self.summary.totals.read(batch)
            .groupBy(F.col("stat_date").alias("metric_date"), "city_level")
            .agg(
                F.sum("order_count").alias("total_orders"),
                money_sum("revenue").alias("total_revenue"),
            )
        )
        self.table.replace(batch, self.table.read(batch - 1), with_growth(daily_totals))


class SummaryLogJob(StreamJob):
    """Reads the logs of coded orders and users as appends, and publishes every summary row that changes."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        super().__init__(spark, path, as_of)
        self.summary = IncrementalSummary(spark, f"{path}/state", "left")
        self.log = RecordLog(spark, path, SUMMARY)

    def prepare(self, order_records: DataFrame, user_records: DataFrame) -> DataFrame:
        return tagged_union(orders=order_records, users=user_records).select(
            "feed", "seq", "record_value"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        columns = from_json_record("record_value", _ORDERS.plus("city_level").schema)
        self.summary.merge(batch, batch_df.select("feed", "seq", columns))
        self.log.publish_results(
            batch, build_layered_summary(self.summary.totals.written(batch), self.as_of)
        )


class MetricsLogJob(StreamJob):
    """Reads the summary log as upserts, and publishes the metrics for each affected date and city level."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        super().__init__(spark, path, as_of)
        self.summary = KeyedTable(spark, f"{path}/state", SUMMARY.plus("seq"))
        self.log = RecordLog(spark, path, METRICS)

    def prepare(self, records: DataFrame) -> DataFrame:
        columns = from_json_record(
            F.coalesce("record_value", "record_key"), SUMMARY.schema
        )
        return records.select(
            "seq", F.isnull("record_value").alias("is_deleted"), columns
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.summary.merge(batch, batch_df)
        affected_keys = (
            self.summary.written(batch).select("stat_date", "city_level").distinct()
        )
        metrics = compute_layered_metrics(self.summary.read(batch), self.as_of)
        results = null_safe_join(
            affected_keys.toDF(*METRICS.key), metrics, METRICS.key, "left"
        )
        self.log.publish_results(
            batch, results.withColumn("is_deleted", F.isnull("total_orders"))
        )
