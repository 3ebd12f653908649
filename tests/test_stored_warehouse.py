"""Tests for auditing and repairing a materialized serving chain, and for the cost of small batches on large state."""

from pathlib import Path

import pytest

from orderstrata.plans.serving import Lookups
from orderstrata.queries import serving_chain, validation
from orderstrata.sources import files
from orderstrata.sources.layouts import BUYER_BUCKETS_SETTING
from orderstrata.sources.shop import Shop
from orderstrata.streaming.chains import ServingChain
from orderstrata.streaming.summaries import SummaryTableJob
from orderstrata.streaming.wide import WideTableJob
from tests.awkward_shop import write_shop, write_table
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    count_scanned_rows,
    setting,
)
from tests.seed_shop import NOON, ORDERS, USERS, make_change, order, user


def get_live_tables(spark, folder: Path) -> tuple:
    return Shop(spark, str(folder)).live_orders(), Shop(spark, str(folder)).live_users()


def wrap_with_exclusion_filter(apply_batch, condition: str):
    return lambda df, batch: apply_batch(df.filter(f"NOT {condition}"), batch)


def test_audit_detects_dropped_records_and_repair_and_rebuild_restore_table(
    spark, tmp_path, monkeypatch
):
    changes = [
        make_change(seq, "u", order(key, 1, f"{seq}.00"))
        for seq, key in enumerate([11, 11, 12, 13, 14], 1)
    ]
    changes.append(make_change(6, "d", ORDERS[4]))
    folder = write_shop(
        tmp_path / "shop",
        source_orders=ORDERS,
        source_users=USERS,
        order_changes=changes,
    )
    data_dir = str(folder)
    root = str(tmp_path / "root")
    chain = ServingChain(spark, root, NOON)
    drop_conditions = {
        chain.detail: "seq = 1",
        chain.wide: "seq = 3",
        chain.serving: "order_seq = 4",
    }
    for job, condition in drop_conditions.items():
        monkeypatch.setattr(
            job, "apply", wrap_with_exclusion_filter(job.apply, condition)
        )
    chain.run(*get_live_tables(spark, folder))

    audit_df = validation.stored_layer_audit(spark, "unread", root)
    lagging_layers = dict(collect_sorted_rows(audit_df, "order_id", "lagging_layer"))
    assert lagging_layers == {11: "DWD", 12: "WIDE", 13: "SERVING", 14: None, 15: None}
    mismatches_df = validation.source_serving_reconcile(spark, data_dir, root)
    assert collect_sorted_rows(mismatches_df, "order_id", "problem") == [
        (12, "stale"),
        (13, "stale"),
        (15, "extra"),
    ]
    validation.serving_table_repair(spark, data_dir, warehouse=root)
    assert validation.source_serving_reconcile(spark, data_dir, root).isEmpty()
    assert (
        validation.serving_filtered_lookup(spark, "unread", Lookups(order_id=13), root)
        .first()
        .total_amount
        == 4
    )

    serving_chain.serving_table_rebuild(spark, data_dir, warehouse=root)
    write_table(folder, "order_changes", [make_change(7, "c", order(16))], part=1)
    assert_matches_sql(
        serving_chain.cdc_to_serving_chain(spark, data_dir, root),
        "cdc_to_serving_chain",
        folder,
    )


def test_paused_stages_catch_up_without_listing_stored_batches(
    spark, tmp_path, monkeypatch
):
    folder = write_shop(tmp_path / "shop", source_orders=ORDERS, source_users=USERS)
    chain = ServingChain(spark, str(tmp_path / "root"), NOON).run(
        *get_live_tables(spark, folder)
    )
    for seq, (paused_stage, expected_lagging) in enumerate(
        [("wide_orders", [(21, "WIDE")]), (None, [])], 1
    ):
        chain.paused = paused_stage
        write_table(
            folder, "order_changes", [make_change(seq, "c", order(20 + seq))], part=seq
        )
        with monkeypatch.context() as patch:
            patch.delattr(files, "names_in")
            chain.run(*get_live_tables(spark, folder))
        assert (
            collect_sorted_rows(
                chain.audit().filter("lagging_layer IS NOT NULL"),
                "order_id",
                "lagging_layer",
            )
            == expected_lagging
        )


@pytest.mark.parametrize("changed_users", [1, 300])
def test_user_changes_scan_only_matching_join_state_buckets(
    spark, tmp_path, changed_users
):
    same_bucket_keys = (
        spark.range(6_000).filter("pmod(xxhash64(id), 16) = 3").take(changed_users)
    )
    user_changes = [
        make_change(seq, "c", user(key, "重庆"))
        for seq, (key,) in enumerate(same_bucket_keys, 1)
    ]
    folder = write_shop(
        tmp_path / "shop",
        source_orders=[order(key, key) for key in range(6_000)],
        user_changes=user_changes,
    )
    with setting(spark, BUYER_BUCKETS_SETTING, "16"):
        job = WideTableJob(spark, str(tmp_path / "job"), NOON).run(
            *get_live_tables(spark, folder)
        )
    assert job.table.written(1).filter("city = '重庆'").count() == changed_users
    assert (
        changed_users
        <= count_scanned_rows(job.sides.orders_of_changed_users(1))
        < 6_000 / 8
    )


def test_new_order_for_high_volume_buyer_updates_one_account(spark, tmp_path):
    order_history = [
        order(key, 1, order_time=NOON.replace(day=1 + key % 15)) for key in range(3_000)
    ]
    change_logs = {
        "order_changes": [make_change(1, "c", order(5_000, 1))],
        "user_changes": [make_change(2, "u", user(1, "上海"))],
    }
    folder = write_shop(
        tmp_path / "shop",
        source_orders=order_history,
        source_users=USERS,
        **change_logs,
    )
    job = SummaryTableJob(spark, str(tmp_path / "job"))
    assert_matches_sql(
        job.run(*get_live_tables(spark, folder)).read(), "stream_dws_summary", folder
    )
    assert count_scanned_rows(job.summary.sides.orders.overwritten(1)) == 0
    write_table(folder, "user_changes", [make_change(3, "u", user(1, "杭州"))], part=1)
    assert_matches_sql(
        job.run(*get_live_tables(spark, folder)).read(), "stream_dws_summary", folder
    )
    affected_accounts = [
        collect_sorted_rows(job.summary.touched_accounts(batch_id))
        for batch_id in (1, 2)
    ]
    assert affected_accounts == [
        [(1, "2024-01-15", "HOME", False)],
        [(1, None, None, True)],
    ]
