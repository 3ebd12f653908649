"""What streaming jobs do besides reaching the right rows. The broken records here are made up for the tests."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from orderstrata.plans.lake import with_order_ranks
from orderstrata.queries import lake, serving_chain, validation
from orderstrata.schemas import RANKED_LAKE_ORDERS
from orderstrata.sources.files import MAX_BATCH_BYTES_SETTING
from orderstrata.sources.shop import Shop
from orderstrata.streaming.capture import EnvelopeSplitJob
from orderstrata.streaming.chains import MetricsChain, ServingChain
from orderstrata.streaming.detail import CLEAN_ORDERS, DetailJob
from orderstrata.streaming.lake import LeaderboardJob
from orderstrata.streaming.patterns import OverdueJob
from orderstrata.streaming.serving import ServingJob
from orderstrata.streaming.wide import WideLogJob
from tests.awkward_shop import EdgeCaseShop, write_shop, write_table
from tests.helpers import assert_matches_sql, collect_sorted_rows, setting
from tests.seed_shop import (
    MORNING,
    NOON,
    ORDERS,
    USERS,
    make_change,
    order,
    record,
    user,
)


def test_running_chain_tracks_order_lifecycle_and_reuses_active_query(spark, tmp_path):
    folder = write_shop(tmp_path / "shop", source_orders=ORDERS[:1], source_users=USERS)
    root = str(tmp_path / "root")
    inputs = (
        Shop(spark, str(folder)).live_orders(),
        Shop(spark, str(folder)).live_users(),
    )
    chain = ServingChain(spark, root, NOON)
    query = chain.start(*inputs, interval="200 milliseconds")
    try:
        statuses = [
            ("c", "PENDING"),
            ("u", "SHIPPED"),
            ("u", "COMPLETED"),
            ("d", "COMPLETED"),
        ]
        lifecycle_changes = [
            make_change(seq, op, order(20, 9, order_status=status))
            for seq, (op, status) in enumerate(statuses, 1)
        ]
        write_table(folder, "order_changes", lifecycle_changes, part=1)
        query.processAllAvailable()
        columns = "order_id", "order_status", "city"
        assert collect_sorted_rows(chain.serving.read(), *columns) == [
            (11, "PENDING", "北京"),
            (20, "COMPLETED", "Unknown City"),
        ]
        tombstones_df = chain.raw_orders.log.read().filter("record_value IS NULL")
        assert collect_sorted_rows(tombstones_df, "seq", "record_key") == [
            (4, '{"order_id":20}')
        ]

        write_table(
            folder, "user_changes", [make_change(5, "c", user(9, "重庆"))], part=1
        )
        second_chain = ServingChain(spark, root, NOON)
        assert (
            second_chain.start(*inputs, interval="200 milliseconds").runId
            == query.runId
            and len(spark.streams.active) == 1
        )
        assert (20, "COMPLETED", "重庆") in collect_sorted_rows(
            second_chain.run(*inputs).serving.read(), *columns
        )
        with pytest.raises(ValueError, match="Stop the chain"):
            validation.serving_table_repair(spark, str(folder), warehouse=root)

        fresh_chain = ServingChain(spark, root, NOON, fresh=True)
        assert not spark.streams.active
        with pytest.raises(RuntimeError, match="ods_orders.*serving_orders"):
            fresh_chain.verify()
        assert chain.serving.read().count() == 2
    finally:
        chain.stop()


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    shop = EdgeCaseShop(seed=7)
    folder = tmp_path / "shop"
    for part in range(3):
        shop.deliver(folder, part, 3)
    with setting(spark, MAX_BATCH_BYTES_SETTING, "1"):
        serving_df = serving_chain.cdc_to_serving_chain(
            spark, str(folder), str(tmp_path / "root")
        )
    assert_matches_sql(serving_df, "cdc_to_serving_chain", folder)
    chain = ServingChain(spark, str(tmp_path / "root"))
    assert all(len(log.batches()) >= 4 for log in chain.layers().values())
    assert_matches_sql(chain.raw_orders.log.history(), "cdc_orders_to_ods", folder)


def test_stream_raises_when_input_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="order_topic"):
        Shop(spark, str(tmp_path)).stream("order_topic")


def test_stage_failure_stops_entire_chain(spark, tmp_path):
    folder = write_shop(tmp_path / "shop")
    (folder / "user_topic.parquet" / "damaged.parquet").write_text("not a Parquet file")
    reader = Shop(spark, str(folder))
    chain = MetricsChain(spark, str(tmp_path / "root"))
    with pytest.raises(StreamingQueryException):
        chain.start(*reader.topics(), interval="1 second").awaitTermination()
    assert not spark.streams.active


def test_emptied_groups_emit_tombstones_to_summary_and_metrics_logs(spark, tmp_path):
    original_order, updated_order = (
        {"order_id": 1, "order_time": f"2024-01-0{day} 00:00:00"} for day in (1, 2)
    )
    folder = write_shop(tmp_path / "shop", order_topic=[record(1, original_order)])
    topics = [
        Shop(spark, str(folder)).stream(name) for name in ("order_topic", "user_topic")
    ]
    chain = MetricsChain(spark, str(tmp_path / "root"), NOON).run(*topics)
    write_table(folder, "order_topic", [record(2, updated_order)], part=1)
    chain.run(*topics)
    for log, date_column in (
        (chain.summary.log, "stat_date"),
        (chain.metrics.log, "metric_date"),
    ):
        assert collect_sorted_rows(
            log.history(), "seq", date_column, "is_tombstone"
        ) == [
            (1, "2024-01-01", False),
            (2, "2024-01-01", True),
            (2, "2024-01-02", False),
        ]
    assert collect_sorted_rows(
        chain.metrics.log.latest(), "total_orders", "total_revenue", "avg_order_value"
    ) == [(1, None, None)]


def test_malformed_records_are_quarantined_once_with_raw_payload(spark, tmp_path):
    valid_order = {"order_id": 1, "user_id": 1, "total_amount": 5}
    order_records = [
        record(1, valid_order),
        record(2, '{"order_id":'),
        record(2, '{"order_id":'),
        record(3, None),
    ]
    folder = write_shop(
        tmp_path / "shop",
        order_topic=order_records,
        user_topic=[record(7, ""), record(7, "")],
    )
    reader = Shop(spark, str(folder))
    detail_job = DetailJob(spark, str(tmp_path / "detail"), CLEAN_ORDERS).run(
        reader.stream("order_topic")
    )
    write_table(
        folder, "order_topic", [*order_records, record(4, {"quantity": "two"})], part=1
    )
    detail_job.run(reader.stream("order_topic"))
    wide_job = WideLogJob(spark, str(tmp_path / "wide")).run(
        detail_job.log.stream(), reader.stream("user_topic")
    )

    assert collect_sorted_rows(detail_job.rejects.read(), "seq", "record_value") == [
        (2, '{"order_id":'),
        (4, '{"quantity": "two"}'),
    ]
    assert collect_sorted_rows(detail_job.log.read(), "seq", "record_key") == [
        (1, '{"order_id":1}')
    ]
    assert collect_sorted_rows(wide_job.rejects.read(), "seq", "record_value") == [
        (7, "")
    ]


def test_split_logs_keep_before_and_after_images_and_rejected_bodies(spark, tmp_path):
    city_update = {
        "before": {"user_id": 1, "city": "a"},
        "after": {"user_id": 1, "city": "b"},
        "op": "u",
    }
    bodies = [
        json.dumps(city_update | {"source": {"table": "users"}}),
        '{"ts_ms": 5}',
        "ping",
    ]
    folder = write_shop(
        tmp_path / "shop",
        capture_feed=[{"seq": seq, "body": body} for seq, body in enumerate(bodies)],
    )
    job = EnvelopeSplitJob(spark, str(tmp_path / "job")).run(
        Shop(spark, str(folder)).stream("capture_feed")
    )
    assert collect_sorted_rows(
        job.logs["users"].read(), "before.city", "after.city"
    ) == [("a", "b")]
    assert collect_sorted_rows(job.set_aside.read(), "seq", "route", "body") == [
        (1, "skipped", None),
        (2, "rejected", "ping"),
    ]


@pytest.mark.parametrize("failures, succeeds", [(3, True), (4, False)])
def test_failed_serving_write_is_retried_three_times(
    spark, tmp_path, monkeypatch, failures, succeeds
):
    job = ServingJob(spark, str(tmp_path))
    attempts = []

    def flaky_upsert(df):
        attempts.append(df.count())
        if len(attempts) <= failures:
            raise OSError("connection lost")

    monkeypatch.setattr(job.table, "upsert", flaky_upsert)
    job.first_retry_seconds = 0
    batch_df = spark.range(1).selectExpr(
        "id AS order_id", "1L AS seq", "1L AS order_seq", "1L AS user_seq"
    )
    if succeeds:
        job.apply(batch_df, 1)
    else:
        with pytest.raises(OSError):
            job.apply(batch_df, 1)
    assert attempts == [1, 1, 1, 1] and job.versions.log.has(1) == succeeds


def test_overdue_alert_fires_without_new_data_and_is_retracted_by_late_change(
    spark, tmp_path
):
    folder = write_shop(
        tmp_path / "shop", order_changes=[make_change(1, "c", order(1))]
    )
    due_time = MORNING + timedelta(hours=48)

    def run_and_collect_alerts(now):
        job = OverdueJob(spark, str(tmp_path / "job"), now).run(
            Shop(spark, str(folder)).stream("order_changes")
        )
        return collect_sorted_rows(job.alerts(), "order_id", "due_time", "ended_time")

    assert run_and_collect_alerts(due_time) == []
    batch_paths = sorted(tmp_path.glob("job/**/batch-*"))
    assert (
        run_and_collect_alerts(due_time) == []
        and sorted(tmp_path.glob("job/**/batch-*")) == batch_paths
    )
    assert run_and_collect_alerts(due_time + timedelta(seconds=1)) == [
        (1, due_time, None)
    ]
    write_table(
        folder,
        "order_changes",
        [make_change(2, "u", order(1, order_status="SHIPPED"), due_time)],
        part=1,
    )
    assert run_and_collect_alerts(due_time + timedelta(hours=1)) == []


def test_leaderboard_promotes_lower_ranked_orders_when_top_orders_drop_out(
    spark, tmp_path
):
    orders = [order(order_id, amount=f"{order_id}.00") for order_id in range(1, 7)]
    changes = [
        make_change(1, "d", orders[5]),
        make_change(2, "u", order(5, amount="0.50")),
        make_change(3, "u", order(4, amount="4.00", order_time=None)),
    ]
    reader = Shop(
        spark,
        str(write_shop(tmp_path / "shop", source_orders=orders, order_changes=changes)),
    )
    leaderboard = (
        LeaderboardJob(spark, str(tmp_path / "job"), places=2)
        .run(reader.live_orders())
        .table
    )
    assert collect_sorted_rows(
        leaderboard.read(0), "order_id", "category_order_rank"
    ) == [(5, 2), (6, 1)]
    assert collect_sorted_rows(
        leaderboard.read(), "order_id", "category_order_rank"
    ) == [(2, 2), (3, 1), (4, 1)]


def test_replaying_change_feed_rebuilds_lake(spark, tmp_path):
    shop = EdgeCaseShop(seed=3)
    folder = tmp_path / "shop"
    for part in range(2):
        feed_df = lake.lake_change_feed(
            spark, str(shop.deliver(folder, part, 2)), str(tmp_path / "job")
        )

    rows_by_key, change_counts = {}, Counter()
    sorted_feed_df = feed_df.orderBy(
        "batch", ~feed_df.change_type.isin("delete", "update_before")
    )
    for _, change_type, _, *row in sorted_feed_df.collect():
        change_counts[change_type] += 1
        if change_type in ("delete", "update_before"):
            assert rows_by_key.pop(row[0]) == row
        else:
            assert rows_by_key.setdefault(row[0], row) is row
    assert (
        len(change_counts) == 4
        and change_counts["update_before"] == change_counts["update_after"]
    )
    rebuilt_df = with_order_ranks(
        spark.createDataFrame(list(rows_by_key.values()), feed_df.schema[3:])
    )
    assert_matches_sql(
        rebuilt_df.select(*RANKED_LAKE_ORDERS.columns), "lake_orders_upsert", folder
    )


def test_freshness_check_measures_per_layer_latency_for_every_change(spark, tmp_path):
    order_changes = [
        make_change(1, "c", order(20)),
        make_change(2, "u", order(20, order_status="SHIPPED"), NOON),
        make_change(3, "d", ORDERS[0]),
        make_change(4, "c", order(21, amount="0.00"), NOON),
    ]
    user_changes = [
        make_change(5, "u", user(2, "重庆")),
        make_change(6, "u", user(5, "重庆")),
    ]
    folder = write_shop(
        tmp_path,
        source_orders=ORDERS,
        source_users=USERS,
        order_changes=order_changes * 2,
        user_changes=user_changes,
    )
    report = (
        validation.live_freshness_check(spark, str(folder), str(tmp_path / "root"))
        .orderBy("seq")
        .collect()
    )
    captured_df = (
        ServingChain(spark, str(tmp_path / "root"))
        .raw_orders.log.read()
        .filter("seq > 0")
    )
    assert [
        seq for (seq,) in captured_df.orderBy("batch", "seq").select("seq").collect()
    ] == [1, 3, 2, 4]

    assert [row.outcome for row in report] == [
        "served",
        "served",
        "captured",
        "captured",
        "served",
        "captured",
    ]
    for row in report[:2]:
        assert (
            0
            < row.ods_seconds
            < row.dwd_seconds
            < row.wide_seconds
            < row.serving_seconds
            < 300
        )
    assert (
        report[2].dwd_seconds is None
        and report[4].serving_seconds > report[4].ods_seconds
    )
    assert all(row.grade for row in report) and not spark.streams.active
