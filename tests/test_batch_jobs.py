"""Test that batch jobs write idempotently and retain rejected records. Payloads are synthetic test data."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderstrata.jobs.order_writes import OrderWriteProcessor
from orderstrata.queries import history, ingest, lake, validation
from orderstrata.schemas import ORDER_CHANGES
from orderstrata.sources.shop import Shop
from tests.awkward_shop import EdgeCaseShop, write_shop
from tests.helpers import (
    Crash,
    assert_matches_sql,
    crash_after_writes,
    collect_sorted_rows,
    setting,
)
from tests.seed_shop import NOON, ORDERS, make_change, order


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return EdgeCaseShop(seed=4).deliver(tmp_path_factory.mktemp("shop"))


def get_batch_sizes(path: Path) -> list[int]:
    return [pq.read_table(batch).num_rows for batch in sorted(path.glob("batch-*"))]


def test_catch_up_commits_each_day_exactly_once_despite_crash(spark, tmp_path):
    changes = [
        make_change(seq, "c", order(seq), NOON + timedelta(days=day))
        for seq, day in enumerate([0, 0, 1, 3, 3, 3, 9], 1)
    ]
    folder = write_shop(tmp_path / "shop", source_orders=ORDERS, order_changes=changes)
    target = tmp_path / "table"
    with crash_after_writes(target, 3), pytest.raises(Crash):
        ingest.current_orders_merge(spark, str(folder), str(target))
    for _ in range(2):
        assert_matches_sql(
            ingest.current_orders_merge(spark, str(folder), str(target)),
            "current_orders_merge",
            folder,
        )
        assert get_batch_sizes(target) == [5, 2, 1, 3, 1]


@pytest.mark.parametrize("name", ["order_log_compaction", "user_log_compaction"])
def test_incremental_compaction_matches_full_compaction(spark, tmp_path, name):
    shop = EdgeCaseShop(seed=5)
    folder = tmp_path / "shop"
    for part in range(2):
        compacted_log = getattr(history, name)(
            spark, str(shop.deliver(folder, part, 2)), str(tmp_path / "log")
        )
        assert_matches_sql(compacted_log, name, folder)


@pytest.mark.parametrize("step", [1, -1], ids=["inserts first", "updates first"])
def test_inserts_and_updates_apply_to_shared_target(spark, tmp_path, step):
    payload = '{"user_id":1,"product_name":"pen","unit_price":2,"total_amount":2}'
    writes = [
        {
            "write_id": order_id,
            "kind": kind,
            "write_time": NOON,
            "order_id": order_id,
            "payload": payload,
        }
        for kind, order_id in (("insert", 20), ("update", 11))
    ]
    folder = write_shop(
        tmp_path / "shop", source_orders=ORDERS[:1], order_writes=writes
    )
    target = tmp_path / "book"
    first_job, second_job = [
        ingest.order_insert_constraints,
        ingest.order_update_touch,
    ][::step]
    with crash_after_writes(target, 2), pytest.raises(Crash):
        first_job(spark, str(folder), str(target))
    second_job(spark, str(folder), str(target))
    stored_orders = OrderWriteProcessor(spark, str(target)).table.read()
    assert collect_sorted_rows(
        stored_orders, "order_id", "product_name", "applied_writes"
    ) == [(11, "pen", 1), (20, "pen", 0)]


def test_backfill_rerun_writes_no_rows(spark, folder, tmp_path):
    for _ in range(2):
        table = lake.lake_early_orders_backfill(spark, str(folder), str(tmp_path))
    assert_matches_sql(table, "lake_early_orders_backfill", folder)
    assert get_batch_sizes(tmp_path)[-1] == 0


def test_compaction_preserves_columns_and_converges_to_latest_records(
    spark, folder, tmp_path
):
    for _ in range(2):
        compacted_log = history.order_log_compaction(spark, str(folder), str(tmp_path))
    assert_matches_sql(compacted_log, "order_log_compaction", folder)
    assert pq.read_table(max(tmp_path.glob("batch-*"))).column_names == [
        *ORDER_CHANGES.fieldNames(),
        "batch",
    ]

    fully_compacted_log = history.order_log_compaction(
        spark, str(folder), str(tmp_path), timedelta(0), NOON + timedelta(days=365)
    )
    latest_seqs = (
        Shop(spark, str(folder)).table("order_changes").groupBy("order_id").max("seq")
    )
    assert collect_sorted_rows(
        fully_compacted_log, "order_id", "seq"
    ) == collect_sorted_rows(latest_seqs)


def test_export_is_globally_sorted_across_files(spark, data_root, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        validation.source_orders_sorted_export(
            spark, str(data_root / "sf0.001"), str(tmp_path)
        )
    files = sorted(tmp_path.glob("batch-*/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    assert [row["order_id"] for row in rows] == sorted(row["order_id"] for row in rows)


def test_applies_writes_in_order_and_retains_rejected_payloads(spark, tmp_path):
    required_fields = '"user_id":1,"product_name":"pen","unit_price":2,"total_amount":2'
    cases = [
        ("insert", 20, f'{{{required_fields},"quantity":null}}', "null_value"),
        ("insert", 20, f'{{{required_fields},"order_time":null}}', "accepted"),
        ("insert", 20, f"{{{required_fields}}}", "duplicate_key"),
        ("insert", 11, f"{{{required_fields}}}", "duplicate_key"),
        ("update", 20, '{"quantity":4,"product_category":"x"}', "accepted"),
        ("update", 20, '{"product_category":null}', "accepted"),
        (
            "update",
            20,
            '{"quantity":5,"order_status":"a status that is too long"}',
            "too_long",
        ),
        ("update", 20, '{"quantity":', "unreadable"),
        ("update", 99, "{}", "unknown_order"),
    ]
    writes = [
        {
            "write_id": i,
            "kind": kind,
            "write_time": NOON + timedelta(hours=i),
            "order_id": order_id,
            "payload": payload,
        }
        for i, (kind, order_id, payload, _) in enumerate(cases)
    ]
    shop = Shop(
        spark,
        str(write_shop(tmp_path / "shop", source_orders=ORDERS, order_writes=writes)),
    )
    processor = OrderWriteProcessor(spark, str(tmp_path / "book"))
    for _ in range(2):
        processor.load(shop.table("source_orders"))
        processor.insert(shop.table("order_writes"))
        processor.update(shop.table("order_writes"))

    columns = (
        "quantity",
        "product_category",
        "order_status",
        "order_time",
        "updated_at",
        "applied_writes",
    )
    stored_order = processor.table.read().filter("order_id = 20")
    assert collect_sorted_rows(stored_order, *columns) == [
        (4, None, "PENDING", None, NOON + timedelta(hours=5), 2)
    ]
    rejected_writes = (
        processor.refused()
        .orderBy("write_id")
        .select("kind", "order_id", "payload", "verdict")
    )
    assert rejected_writes.collect() == [
        case for case in cases if case[3] != "accepted"
    ]


def test_quarantines_invalid_and_malformed_records_with_raw_payload(
    spark, folder, tmp_path
):
    violations = validation.serving_constraint_violations(
        spark, str(folder), str(tmp_path / "offending")
    )
    quarantined_rows = pq.read_table(
        max((tmp_path / "offending").glob("batch-*"))
    ).to_pylist()
    assert (
        all(row["record_value"] for row in quarantined_rows)
        and sum(len(row["reasons"]) for row in quarantined_rows) == violations.count()
    )

    inserts_with_defaults = ingest.order_insert_defaults(
        spark, str(folder), str(tmp_path / "unreadable")
    )
    inserts = Shop(spark, str(folder)).table("order_writes").filter("kind = 'insert'")
    assert get_batch_sizes(tmp_path / "unreadable") == [
        inserts.count() - inserts_with_defaults.count()
    ]
