"""Point-in-time dashboard reports, built from the lake after each daily delivery."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.operators.changelog import ChangingTable, get_arrival_dates
from orderstrata.plans.reports import build_dashboard
from orderstrata.schemas import GROWTH, schema
from orderstrata.sources.layouts import PartitionLayout, PartitionedLog
from orderstrata.sources.logs import INITIAL_LOAD, BatchLog
from orderstrata.streaming.lake import LakeJob

MAX_CONCURRENT_REPORTS = 3

_BY_DELIVERY = PartitionLayout("delivery", "string(delivery)")
_REPORT_SCHEMA = schema(
    "report_date city_level order_count revenue growth_rate user_count total_spend",
    growth_rate=GROWTH,
)


class DashboardJob(LakeJob):
    """Loads order and user changes into the lake one arrival date at a time and stores a report for each date.

    A delivery, its lake batch and its report share a batch number and are each written once, so a restarted job resumes
    where it stopped. Ranks are not maintained because no report uses them.
    """

    offers_views = False
    keeps_ranks = False

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        super().__init__(spark, path, as_of)
        self.reports = BatchLog(spark, f"{path}/reports", _REPORT_SCHEMA)

    def catch_up(self, orders: ChangingTable, users: ChangingTable) -> "DashboardJob":
        """Process all dates without a report. Batches are immutable, so loading and reporting can run concurrently."""
        self.load(orders, users)
        deliveries = self._deliver(orders, users)
        pending_deliveries = deliveries.filter(
            ~F.col("delivery").isin(self.reports.batches())
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
            futures = []
            for batch, report_date in sorted(
                pending_deliveries.select("delivery", "day").distinct().collect()
            ):
                self.apply(deliveries.filter(F.col("delivery") == batch), batch)
                futures.append(
                    pool.submit(
                        inheritable_thread_target(self.spark)(self._report),
                        batch,
                        report_date,
                    )
                )
        for future in futures:
            future.result()
        return self

    def _deliver(self, orders: ChangingTable, users: ChangingTable) -> DataFrame:
        """Store each new arrival date's changes under the next ``delivery`` number and return all deliveries.

        Late-arriving changes for a closed date are assigned to the first new date.
        """
        changes = self.prepare(
            orders.changes.drop("old_row"), users.changes.drop("old_row")
        )
        delivery_schema = changes.selectExpr(
            "*", "date(NULL) AS day", "0L AS delivery"
        ).schema
        log = PartitionedLog(
            self.spark,
            f"{self.path}/deliveries",
            delivery_schema,
            _BY_DELIVERY,
            ["feed"],
        )
        last_closed_date, last_delivery = (
            log.read().agg(F.max("day"), F.max("delivery")).first()
        )
        if new_dates := [
            day
            for day in get_arrival_dates(changes)
            if last_closed_date is None or day > last_closed_date
        ]:
            day = F.greatest(F.to_date("arrival_time"), F.lit(new_dates[0]))
            delivery_columns = {
                "day": day,
                "delivery": (last_delivery or INITIAL_LOAD)
                + F.array_position(F.lit(new_dates), day),
            }
            log.publish(
                log.next_batch(),
                changes.join(log.read(), ["feed", "seq"], "left_anti").withColumns(
                    delivery_columns
                ),
            )
        return log.read()

    def _report(self, batch: int, report_date: date) -> None:
        views = self.lake.register_views(batch)
        self.reports.publish(
            batch, build_dashboard(views["dwd_orders"], views["dwd_users"], report_date)
        )
