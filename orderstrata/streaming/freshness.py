"""Measures the wall-clock latency of changes through a running serving chain.

All timestamps are file modification times, so they come from a single clock.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.json_records import (
    from_json_record,
    epoch_millis_to_timestamp_sql,
)
from orderstrata.functions.rules import is_valid_order
from orderstrata.operators.changelog import ChangingTable, is_delete
from orderstrata.operators.unions import union_all
from orderstrata.plans.freshness import compute_change_delays
from orderstrata.schemas import schema
from orderstrata.sources.logs import BatchLog, RecordLog
from orderstrata.streaming.chains import ServingChain
from orderstrata.streaming.inboxes import Inboxes


def run_freshness_check(
    orders: ChangingTable,
    users: ChangingTable,
    path: str,
    num_batches: int,
    interval: str = "100 milliseconds",
) -> DataFrame:
    """Start a new chain from the snapshots, replay all changes, and return the result of ``compute_change_delays``.

    Changes are replayed in arrival order in up to ``num_batches`` batches. Each is served before the next is sent.
    """
    chain = ServingChain(orders.snapshot.sparkSession, path, fresh=True)
    inboxes = Inboxes(f"{chain.path}/inbox", orders=orders, users=users)
    query = chain.start(*inboxes.live_tables(), interval=interval)
    try:
        for since, until in pairwise([None, *inboxes.even_cuts(num_batches), None]):
            inboxes.deliver(since, until)
            query.processAllAvailable()
    finally:
        query.stop()
    return measure_delays(chain, inboxes.logs)


def measure_delays(
    chain: ServingChain, input_logs: Mapping[str, BatchLog]
) -> DataFrame:
    """Run ``compute_change_delays`` on all changes in the ``orders`` and ``users`` input logs of ``chain``."""
    arrivals = (
        _read_with_write_time(input_logs["orders"])
        .withColumn("must_be_served", ~is_delete() & is_valid_order())
        .selectExpr(
            "'orders' AS feed",
            "order_id AS id",
            "seq",
            "seen_at AS arrived_at",
            "must_be_served",
        )
        .union(
            _read_with_write_time(input_logs["users"]).selectExpr(
                "'users'", "user_id", "seq", "seen_at", "false"
            )
        )
    )

    def read_layer_writes(log: RecordLog, feed: str, layer: str) -> DataFrame:
        keys = (
            _read_with_write_time(log)
            .filter("seq > 0")
            .select(
                "seq", "seen_at", from_json_record("record_key", schema(log.spec.id))
            )
        )
        return keys.selectExpr(
            f"'{layer}' AS layer",
            "seen_at",
            f"'{feed}' AS feed",
            f"{log.spec.id} AS id",
            "seq",
        )

    lineage_columns = from_json_record(
        "record_value", schema("order_id user_id order_seq user_seq")
    )
    wide_df = _read_with_write_time(chain.wide.log).select(
        "seq", "seen_at", lineage_columns
    )
    served_df = _read_with_write_time(chain.serving.versions.log).selectExpr(
        "order_id", "seq", "seen_at AS served_at"
    )
    downstream_writes = (
        wide_df.filter("order_seq > 0 OR user_seq > 0")
        .join(served_df, ["order_id", "seq"], "left")
        .selectExpr(
            "*",
            "stack(2, 'orders', order_id, order_seq, 'users', user_id, user_seq) AS (feed, id, version)",
        )
        .filter("version > 0")
        .selectExpr(
            "feed", "id", "version AS seq", "seen_at AS wide", "served_at AS serving"
        )
        .unpivot(["feed", "id", "seq"], ["wide", "serving"], "layer", "seen_at")
    )
    layer_writes = union_all(
        read_layer_writes(chain.raw_orders.log, "orders", "ods"),
        read_layer_writes(chain.raw_users.log, "users", "ods"),
        read_layer_writes(chain.detail.log, "orders", "dwd"),
        downstream_writes,
    )
    return compute_change_delays(arrivals, layer_writes)


def _read_with_write_time(log: BatchLog) -> DataFrame:
    """Read a log and add each row's file modification time as ``seen_at``."""
    write_time_sql = epoch_millis_to_timestamp_sql(
        "unix_millis(_metadata.file_modification_time)"
    )
    return log.read().withColumn(
        "seen_at",
        F.expr(write_time_sql if log.batches() else "CAST(NULL AS TIMESTAMP_NTZ)"),
    )
