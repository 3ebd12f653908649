"""The database tests use the in-memory Derby bundled with Spark, which runs in the test JVM and opens no port."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from orderstrata import cli, schemas
from orderstrata.queries.serving_chain import checked_serving_sink
from orderstrata.sources import broker
from orderstrata.sources.jdbc import JdbcTable
from orderstrata.sources.shop import Shop
from orderstrata.streaming.serving import ServingJob
from orderstrata.streaming.wide import DirectWideLogJob
from tests.awkward_shop import write_shop, write_table
from tests.helpers import collect_sorted_rows, setting
from tests.seed_shop import MORNING, NOON, ORDERS, USERS, make_change, order, record


def create_table(spark, url: str, name: str, spec: schemas.TableSpec) -> JdbcTable:
    table = JdbcTable(spark, url, name, spec, connections=2)
    sql_types = {"string": "VARCHAR(200)", "timestamp_ntz": "TIMESTAMP"}
    spark_types = {field.name: field.dataType.simpleString() for field in spec.schema}
    columns_ddl = ", ".join(
        f'"{column}" {sql_types.get(dtype, dtype)}'
        for column, dtype in spark_types.items()
    )
    table.execute(f'CREATE TABLE {name} ({columns_ddl}, PRIMARY KEY ("{spec.id}"))')
    return table


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return create_table(
        spark,
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "served",
        schemas.SERVING_ORDERS,
    )


def test_serving_job_upserts_into_database(spark, tmp_path, database):
    folder = write_shop(tmp_path / "shop", source_orders=ORDERS[:2], source_users=USERS)
    shop = Shop(spark, str(folder))
    wide_job = DirectWideLogJob(spark, str(tmp_path / "wide"), NOON)
    serving_job = ServingJob(spark, str(tmp_path / "serving"), NOON, database)
    assert serving_job.read().count() == 0

    serving_job.run(wide_job.run(shop.live_orders(), shop.live_users()).log.stream())
    write_table(
        folder,
        "order_changes",
        [make_change(1, "u", order(11, 5, "1.50")), make_change(2, "c", order(16))],
        part=1,
    )
    serving_job.run(wide_job.run(shop.live_orders(), shop.live_users()).log.stream())
    serving_job.apply(serving_job.prepare(wide_job.log.read([0])), batch=3)

    assert collect_sorted_rows(
        serving_job.read(), "order_id", "city", "total_amount", "order_time"
    ) == [
        (11, "杭州", Decimal("1.50"), MORNING),
        (12, "上海", Decimal("13000.01"), MORNING),
        (16, "北京", Decimal("10.00"), MORNING),
    ]
    assert collect_sorted_rows(
        serving_job.read().filter("city = '上海'"), "order_id"
    ) == [(12,)]


def test_fresh_cli_run_updates_rows_from_previous_run(
    spark, tmp_path, database, monkeypatch
):
    folder = write_shop(
        tmp_path / "shop", order_changes=[make_change(1, "u", order(11, 1, "1.00"))]
    )
    snapshots = Shop(
        spark,
        str(
            write_shop(
                tmp_path / "snapshots", source_orders=ORDERS[:2], source_users=USERS
            )
        ),
    )
    for name, spec in (("orders", schemas.ORDERS), ("users", schemas.USERS)):
        create_table(spark, database.url, name, spec).upsert(
            snapshots.table(f"source_{name}")
        )
    sent_counts = Counter()
    monkeypatch.setattr(
        broker,
        "send_to_topic",
        lambda records, _, topic: sent_counts.update({topic: records.count()}),
    )
    follow_args = [
        "follow",
        "serving",
        str(folder),
        str(tmp_path / "root"),
        "--once",
        "--snapshot-url",
        database.url,
    ]
    follow_args += ["--serve-url", database.url, "--serve-table", "served"]

    cli.main([*follow_args, "--mirror-servers", "unused"])
    assert sent_counts == {
        "ods_orders": 3,
        "ods_users": 5,
        "dwd_orders": 3,
        "wide_orders": 3,
    }
    write_table(
        folder, "order_changes", [make_change(2, "u", order(11, 1, "2.00"))], part=1
    )
    cli.main([*follow_args, "--fresh"])
    assert collect_sorted_rows(database.read(), "order_id", "total_amount") == [
        (11, 2),
        (12, Decimal("13000.01")),
    ]


def test_rejected_update_keeps_existing_row_until_corrected(spark, tmp_path, database):
    valid_order = {
        "order_id": 1,
        "user_id": 1,
        "product_name": "cup",
        "quantity": 1,
        "unit_price": 5,
        "total_amount": 5,
    }
    incomplete_order = valid_order | {"order_id": 2, "quantity": None}
    folder = write_shop(
        tmp_path / "shop",
        order_topic=[record(1, valid_order), record(2, incomplete_order)],
    )

    def run_with_city_update(seq: int, city: str) -> list[tuple]:
        write_table(
            folder, "user_topic", [record(seq, {"user_id": 1, "city": city})], part=seq
        )
        outcomes_df = checked_serving_sink(
            spark, str(folder), str(tmp_path / "root"), database=database
        )
        return collect_sorted_rows(
            outcomes_df, "order_id", "outcome", "refused_columns"
        )

    assert run_with_city_update(1, "old") == [
        (1, "served", None),
        (2, "refused", "quantity"),
    ]
    assert run_with_city_update(2, "x" * 300) == [
        (1, "refused", "city"),
        (2, "refused", "city,quantity"),
    ]
    assert collect_sorted_rows(database.read(), "order_id", "city") == [(1, "old")]
    assert run_with_city_update(3, "new") == [
        (1, "served", None),
        (2, "refused", "quantity"),
    ]
    assert collect_sorted_rows(database.read(), "order_id", "city") == [(1, "new")]


def test_null_key_records_are_spread_across_partitions(spark):
    records_df = spark.range(100).selectExpr(
        "id AS seq", "string(NULL) AS record_key", "'x' AS record_value"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            broker.to_messages(records_df)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )


def test_broker_offsets_map_to_unique_seq_and_preserve_per_key_order(spark):
    sent_at = datetime(2024, 1, 15, 12)
    messages_df = spark.createDataFrame(
        [
            (b"a", b"1", 0, 0, sent_at),
            (b"b", "二".encode(), 1, 0, sent_at),
            (b"a", None, 0, 1, sent_at),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    records_df = broker.to_records(messages_df)
    assert records_df.filter("seq > 0").select("seq").distinct().count() == 3
    output_messages = broker.to_messages(
        records_df.orderBy("seq", ascending=False)
    ).collect()
    assert sorted(output_messages, key=lambda message: message.key) == [
        ("a", "1"),
        ("a", None),
        ("b", "二"),
    ]
