"""Tests for logs and keyed tables: atomic, idempotent batch writes and consistent reads across compaction."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderstrata.operators import selection
from orderstrata.operators.selection import make_value_filter
from orderstrata.schemas import ORDERS, TableSpec, schema
from orderstrata.sources import logs as log_module
from orderstrata.sources.keyed_table import MAX_CHANGE_FOLDERS_SETTING, KeyedTable
from orderstrata.sources.layouts import (
    BUYER_BUCKETS_SETTING,
    PartitionLayout,
    resolve_buyer_bucketing,
)
from orderstrata.sources.logs import BatchLog, RecordLog, find_last_consecutive
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    setting,
)

CITIES = TableSpec(("user_id",), schema("user_id seq city"))
BY_CITY = PartitionLayout("city", "coalesce(substring(city, 1, 1), 'none')")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), CITIES)


def changes(spark, *rows):
    """Build a change DataFrame from (user_id, seq, city) tuples. A null city marks a delete."""
    return (
        spark.createDataFrame(rows, CITIES.schema)
        .coalesce(1)
        .withColumn("is_deleted", F.isnull("city"))
    )


def test_late_change_does_not_overwrite_newer_row_or_restore_deleted_row(spark, table):
    table.merge(0, changes(spark, (1, 0, "a"), (2, 0, "a"), (3, 0, "a")))
    with setting(spark, MAX_CHANGE_FOLDERS_SETTING, "1"):
        table.merge(1, changes(spark, (1, 20, "new"), (2, 21, None), (4, 22, None)))
    table.merge(
        2,
        changes(
            spark,
            (1, 10, "late"),
            (2, 11, "late"),
            (3, 12, "late"),
            (4, 13, "late"),
            (1, 20, "new"),
        ),
    )
    assert collect_sorted_rows(table.read()) == [(1, 20, "new"), (3, 12, "late")]
    assert collect_sorted_rows(table.written(2), "user_id") == [(3,)]


def test_merge_ignores_duplicate_batch_id(spark, table):
    table.merge(1, changes(spark, (1, 1, "first")))
    table.merge(1, changes(spark, (1, 2, "second")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "first")]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.merge(0, changes(spark, (1, 0, "a")))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id AS user_id",
        "5L AS seq",
        "IF(id < 7, 'b', raise_error('lost disk')) AS city",
    )
    with pytest.raises(Exception, match="lost disk"):
        table.write(1, failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 0, "a")]
    table.write(1, failing_df.filter("user_id = 1"))
    assert collect_sorted_rows(table.read()) == [(1, 5, "b")]


@pytest.mark.parametrize("layout", [None, BY_CITY])
def test_compaction_preserves_every_version(spark, tmp_path, layout):
    table, rng, state, versions = (
        KeyedTable(spark, str(tmp_path), CITIES, layout),
        random.Random(3),
        {},
        [],
    )
    with setting(spark, MAX_CHANGE_FOLDERS_SETTING, "3"):
        for batch_id in range(7):
            rows = [
                (key, batch_id, rng.choice(["a", "ab", "b", None]))
                for key in rng.sample(range(8), 4)
            ]
            table.write(batch_id, changes(spark, *rows))
            state |= {row[0]: row for row in rows}
            versions.append([row for row in state.values() if row[2]])
    for batch_id, rows in enumerate(versions):
        assert_same_rows(table.read(batch_id).collect(), rows)
    assert (
        len(
            {
                file.partition(f"{tmp_path}/")[2].partition("/")[0]
                for file in table.read().inputFiles()
            }
        )
        == 3
    )


@pytest.fixture(params=["listed", "joined"])
def any_selection(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(selection, "MAX_LISTED_VALUES", 0)


@pytest.mark.usefixtures("any_selection")
def test_value_filter_handles_nulls_and_empty_value_set(spark):
    df = changes(spark, (1, 0, "a"), (2, 0, None), (3, 0, "b"))
    assert collect_sorted_rows(
        make_value_filter(df.filter("user_id < 3").select("city"))(df), "user_id"
    ) == [(1,), (2,)]
    assert (
        collect_sorted_rows(make_value_filter(df.filter("false").select("city"))(df))
        == []
    )


@pytest.mark.usefixtures("any_selection")
def test_partition_lookup_excludes_moved_and_deleted_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), CITIES, BY_CITY)
    table.write(0, changes(spark, (1, 0, "a"), (2, 0, "a"), (3, 0, "b"), (4, 0, "a")))
    table.write(1, changes(spark, (1, 1, "b"), (3, 1, "a"), (5, 1, "a")))
    table.write(2, changes(spark, (2, 2, None), (5, 2, "ab")))
    city_filter = BY_CITY.selection(spark.createDataFrame([("a",)], "city string"))
    for batch_id, expected in enumerate([[1, 2, 4], [2, 3, 4, 5], [3, 4]]):
        assert (
            sorted(row.user_id for row in table.lookup(city_filter, batch_id).collect())
            == expected
        )
    assert collect_sorted_rows(table.written(2), "user_id", "is_deleted") == [
        (2, True),
        (5, False),
    ]


def test_replace_writes_and_reports_only_changed_rows(spark, table):
    table.write(0, changes(spark, (1, 0, "same"), (2, 0, "old"), (3, 0, "gone")))
    table.replace(
        1, table.read(0), changes(spark, (1, 0, "same"), (2, 0, "new"), (4, 0, "added"))
    )
    assert collect_sorted_rows(table.changes(1), "user_id", "change_type", "city") == [
        (2, "update_after", "new"),
        (2, "update_before", "old"),
        (3, "delete", "gone"),
        (4, "insert", "added"),
    ]


@pytest.mark.usefixtures("any_selection")
def test_small_batch_does_not_shuffle_table(spark, table):
    table.write(
        0, spark.range(1000).selectExpr("id AS user_id", "0L AS seq", "'a' AS city")
    )
    table.merge(1, changes(spark, (1, 1, "b")))
    assert "hashpartitioning" not in get_physical_plan(
        table.overwritten(1).union(table.read())
    )


def test_large_stored_change_set_is_not_broadcast(spark, table):
    table.write(
        0, spark.range(60_000).selectExpr("id AS user_id", "0L AS seq", "'a' AS city")
    )
    table.write(
        1,
        spark.range(50_000).selectExpr(
            "id AS user_id", "10 + id AS seq", "md5(string(id)) AS city"
        ),
    )
    effective_df = table.effective(
        2,
        changes(
            spark, (1, 5, "late"), (2, 6, "late"), (2, 99, "new"), (55_000, 7, "late")
        ),
    )
    assert "Broadcast" not in get_physical_plan(table.read()) + get_physical_plan(
        effective_df
    )
    assert collect_sorted_rows(effective_df, "user_id", "city") == [
        (2, "new"),
        (55_000, "late"),
    ]
    assert table.read().selectExpr("count(*)", "count_if(city = 'a')").first() == (
        60_000,
        10_000,
    )


def test_changes_newer_than_all_rows_of_large_table_skip_join(spark, table):
    table.write(
        1,
        spark.range(50_000).selectExpr(
            "id AS user_id", "1L AS seq", "md5(string(id)) AS city"
        ),
    )
    unapplied_df = table.unapplied(changes(spark, (1, 2, "new")), 1)
    assert "Join" not in get_physical_plan(unapplied_df) and collect_sorted_rows(
        unapplied_df, "user_id", "city"
    ) == [(1, "new")]


def test_recent_order_lookup_pushes_down_key_range_filter(spark, tmp_path):
    orders = KeyedTable(spark, str(tmp_path), ORDERS.only("quantity"))
    orders.write(
        0,
        spark.range(1000, numPartitions=10).selectExpr(
            "id AS order_id", "1 AS quantity"
        ),
    )
    orders.write(
        1, spark.range(998, 2000).selectExpr("id AS order_id", "2 AS quantity")
    )
    assert collect_sorted_rows(orders.overwritten(1)) == [(998, 1), (999, 1)]
    assert "GreaterThanOrEqual(order_id,998)" in get_physical_plan(
        orders.overwritten(1)
    )
    assert count_scanned_rows(orders.overwritten(1)) - orders.written(1).count() == 100


def test_batch_job_cannot_write_to_streaming_table(table):
    Path(table.path, "checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="streaming job"):
        table.log.next_batch()


@pytest.mark.parametrize(
    "writers", ["aaaaa", "abcde", "aabba"], ids=["one run", "restarts", "taking turns"]
)
@pytest.mark.parametrize("remembered_runs", [1, 256])
def test_log_deduplicates_against_all_earlier_batches(
    spark, tmp_path, monkeypatch, writers, remembered_runs
):
    monkeypatch.setattr(log_module, "REMEMBERED_RUNS", remembered_runs)
    logs = {writer: BatchLog(spark, str(tmp_path), schema("seq")) for writer in writers}
    seq_ranges = [(1, 4), (10, 12), (0, 0), (3, 15), (9, 14)]
    for batch_id, (writer, (start, end)) in enumerate(
        zip(writers, seq_ranges), start=1
    ):
        logs[writer].publish_unseen(batch_id, spark.range(start, end).toDF("seq"))
    assert sorted(row.seq for row in logs["a"].read().collect()) == list(range(1, 15))


def test_finds_last_batch_without_listing():
    assert [
        find_last_consecutive(range(1, last + 1).__contains__) for last in range(70)
    ] == list(range(70))
    assert find_last_consecutive(lambda batch_id: batch_id <= 10**15) == 10**15


def test_table_keeps_initial_bucket_count(spark, tmp_path):
    with setting(spark, BUYER_BUCKETS_SETTING, "7"):
        path, layout = resolve_buyer_bucketing(spark, str(tmp_path), "cities")
    KeyedTable(spark, path, CITIES, layout).write(0, changes(spark, (1, 0, "a")))
    assert (
        resolve_buyer_bucketing(spark, str(tmp_path), "cities")
        == (path, layout)
        != resolve_buyer_bucketing(spark, str(tmp_path), "other")
    )


def test_snapshot_records_with_different_keys_are_not_deduplicated(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path), CITIES.only("city"))
    log.publish_unseen(1, log.encode(changes(spark, (1, 0, "a"))))
    log.publish_unseen(
        2, log.encode(changes(spark, (1, 0, "a"), (2, 0, "b"), (1, 5, None)))
    )
    assert log.read().count() == 3
    assert collect_sorted_rows(log.values()) == [(0, 1, "a"), (0, 2, "b")]
    assert collect_sorted_rows(log.latest()) == [(2, "b")]
