"""Jobs that incrementally maintain the lake tables and order ranks from the change streams."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.functions.rules import is_valid_order
from orderstrata.functions.times import date_key
from orderstrata.jobs.lake import Lake
from orderstrata.operators.changelog import is_delete
from orderstrata.operators.joins import null_safe_join
from orderstrata.operators.ranking import top_n_per_group
from orderstrata.operators.selection import make_id_filter
from orderstrata.operators.unions import tagged_union, union_all
from orderstrata.plans.lake import (
    to_lake_orders,
    to_lake_users,
    is_raw,
    build_order_lake,
    build_user_lake,
    with_order_ranks,
)
from orderstrata.schemas import LAKE_ORDERS, RANKED_LAKE_ORDERS
from orderstrata.session import cached, run_concurrently
from orderstrata.sources.keyed_table import KeyedTable
from orderstrata.sources.layouts import BY_MONTH
from orderstrata.sources.logs import INITIAL_LOAD, BatchLog
from orderstrata.streaming.job import SnapshotJob

_LEADERBOARD_GROUP_COLUMNS = ["order_date", "product_category"]
_LEADERBOARD_CANDIDATES = RANKED_LAKE_ORDERS.only(
    *_LEADERBOARD_GROUP_COLUMNS, "user_id", "total_amount"
)


class LakeJob(SnapshotJob):
    """Upserts valid orders and users into ``lake``, deletes the rest, and refreshes the session's views after each batch.

    ``early`` holds the imported ``orders`` and ``users`` that seed a new lake. A seed user is overwritten by any
    source version, and a seed order by any version with a positive amount, even a stale one. With ``backfill``, each
    batch also promotes the remaining valid raw orders. With ``publish_changes``, each batch's order changes are
    appended to ``feed``, which other jobs can read as a stream. The feed does not include ranks.
    """

    feeds = ("orders", "users")
    offers_views = True
    keeps_ranks = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: datetime | None = None,
        early: Mapping[str, DataFrame] | None = None,
        backfill: bool = False,
        publish_changes: bool = False,
    ):
        super().__init__(spark, path, as_of)
        self.lake = Lake(spark, path)
        self.feed = BatchLog(
            spark, f"{path}/feed", LAKE_ORDERS.plus("seq change_type").schema
        )
        self.early = early or {}
        self.backfill = backfill
        self.publish_changes = publish_changes

    def prepare(self, *versions: DataFrame) -> DataFrame:
        return tagged_union(**dict(zip(self.feeds, versions, strict=True))).drop(
            "change_time"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        handlers = {"orders": self._apply_orders, "users": self._apply_users}
        run_concurrently(
            self.spark,
            *[
                partial(handlers[feed], batch_df.filter(f"feed = '{feed}'"), batch)
                for feed in self.feeds
            ],
        )
        self.lake.commit(batch)
        if self.publish_changes:
            self.feed.publish(batch, self.lake.orders.changes(batch))
        if self.offers_views:
            self.lake.register_views(batch)

    def resume(self) -> None:
        if self.offers_views:
            self.lake.register_views()

    def _apply_users(self, versions: DataFrame, batch: int) -> None:
        if batch == INITIAL_LOAD:
            self.lake.users.write(
                batch, build_user_lake(versions, self.as_of, self.early.get("users"))
            )
            return
        updates = to_lake_users(self.lake.users.effective(batch, versions), self.as_of)
        self.lake.users.write(
            batch,
            updates.withColumns({"is_deleted": is_delete(), "is_early": F.lit(False)}),
        )

    def _apply_orders(self, versions: DataFrame, batch: int) -> None:
        if batch == INITIAL_LOAD:
            updates = build_order_lake(versions, self.as_of, self.early.get("orders"))
        else:
            flags = {
                "is_deleted": is_delete() | ~is_valid_order(),
                "is_early": F.lit(False),
            }
            updates = to_lake_orders(
                self.lake.orders.effective(batch, versions), self.as_of
            ).withColumns(flags)
            if self._started_early:
                updates = self._over_early_rows(updates, versions, batch)
        self.lake.orders.write(batch, updates)
        if self.keeps_ranks:
            self._rank(batch)

    @cached_property
    def _started_early(self) -> bool:
        return not self.lake.orders.read(INITIAL_LOAD).filter("is_early").isEmpty()

    def _over_early_rows(
        self, updates: DataFrame, versions: DataFrame, batch: int
    ) -> DataFrame:
        """Merge updates with the seed rows.

        A retained seed row takes the highest ``seq`` seen, so a late version can only delete it.
        """
        value_struct = F.struct(*self.lake.orders.spec.value_columns, "is_deleted")
        superseded_ids = (
            versions.filter(is_valid_order())
            .selectExpr("order_id", "true AS is_displaced")
            .distinct()
        )
        return (
            self._early_rows(versions, batch)
            .withColumn("is_deleted", F.lit(False))
            .select("order_id", value_struct.alias("early"), "is_promoted")
            .join(superseded_ids, "order_id", "left")
            .join(
                updates.select("order_id", value_struct.alias("new")),
                "order_id",
                "full",
            )
            .filter("new IS NOT NULL OR is_displaced OR is_promoted")
            .withColumn("row", F.expr("IF(early IS NULL OR is_displaced, new, early)"))
            .selectExpr(
                "order_id", "row.*", "coalesce(new.seq, early.seq) AS highest_seq"
            )
            .withColumns(
                {
                    "seq": F.col("highest_seq"),
                    "is_deleted": F.expr("coalesce(is_deleted, true)"),
                }
            )
        )

    def _early_rows(self, versions: DataFrame, batch: int) -> DataFrame:
        """Return the seed rows with versions in this batch, plus the backfill-eligible rows in promoted form."""
        orders = self.lake.orders
        needs_backfill = F.lit(self.backfill) & is_raw() & is_valid_order()
        matched_df = orders.lookup(
            make_id_filter(versions.select("order_id")), batch - 1
        ).filter(F.col("is_early") & ~needs_backfill)
        promoted_df = to_lake_orders(
            orders.read(batch - 1).filter(needs_backfill), self.as_of
        )
        return union_all(matched_df, promoted_df.withColumn("is_promoted", F.lit(True)))

    def _rank(self, batch: int) -> None:
        """Recompute ranks for the current and previous dates of the batch's orders, and write those that changed."""
        orders, ranks = self.lake.orders, self.lake.ranks
        if batch == INITIAL_LOAD:
            ranks.write(
                batch,
                with_order_ranks(_select_leaderboard_candidates(orders.read(batch))),
            )
            return
        with cached(
            orders.log.read([batch]).select("order_date").distinct()
        ) as affected_dates:
            date_filter = BY_MONTH.selection(affected_dates)
            with cached(
                _select_leaderboard_candidates(orders.lookup(date_filter, batch))
            ) as candidates:
                ranks.replace(
                    batch,
                    ranks.lookup(date_filter, batch - 1),
                    with_order_ranks(candidates),
                )


def _select_leaderboard_candidates(lake_orders: DataFrame) -> DataFrame:
    return lake_orders.filter("product_category_code IS NOT NULL").select(
        "order_id", *_LEADERBOARD_GROUP_COLUMNS, "total_amount"
    )


class OrderLakeJob(LakeJob):
    """Maintains a lake containing only orders."""

    feeds = ("orders",)
    offers_views = False


class UserLakeJob(LakeJob):
    """Maintains a lake containing only users."""

    feeds = ("users",)
    offers_views = False


class LeaderboardJob(SnapshotJob):
    """Maintains the top N valid orders by amount for each date and raw category."""

    def __init__(self, spark: SparkSession, path: str, places: int = 10):
        super().__init__(spark, path)
        self.places = places
        self.orders = KeyedTable(
            spark, f"{path}/state", _LEADERBOARD_CANDIDATES.plus("seq"), BY_MONTH
        )
        self.table = KeyedTable(
            spark, path, _LEADERBOARD_CANDIDATES.plus("category_order_rank")
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        dated_orders = orders.withColumn("order_date", date_key("order_time"))
        return dated_orders.select(
            "seq",
            *_LEADERBOARD_CANDIDATES.columns,
            (is_delete() | ~is_valid_order()).alias("is_deleted"),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.orders.merge(batch, batch_df)
        changed_orders = self.orders.written(batch)
        leaderboard = self.table.read(batch - 1)
        # Lower-ranked orders are needed only for dates on which a top-N order changed. For all other dates, the new
        # top N is a subset of the previous top N and the changed orders.
        with cached(
            leaderboard.join(changed_orders, "order_id", "left_semi")
            .select("order_date")
            .distinct()
        ) as rescan_dates:
            incremental_candidates = union_all(
                leaderboard, changed_orders.filter("NOT is_deleted")
            )
            rescanned_orders = self.orders.lookup(
                BY_MONTH.selection(rescan_dates), batch
            )
            candidates = union_all(
                null_safe_join(
                    incremental_candidates, rescan_dates, ["order_date"], "left_anti"
                ),
                rescanned_orders,
            )
            top_orders = top_n_per_group(
                candidates.to(_LEADERBOARD_CANDIDATES.schema),
                _LEADERBOARD_GROUP_COLUMNS,
                "total_amount",
                "category_order_rank",
                self.places,
            )
            self.table.replace(batch, leaderboard, top_orders)
