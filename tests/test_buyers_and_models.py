"""Test account linking against a plain Python reference, and the models on held-out data. Contacts are synthetic."""

from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderstrata.models import forecast
from orderstrata.queries import buyers
from orderstrata.sources.shop import Shop
from tests.awkward_shop import EdgeCaseShop, write_shop
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
)
from tests.seed_shop import ORDERS, make_change, order, user


def link_accounts_by_brute_force(users) -> list[tuple]:
    edges = []
    for row in users:
        email = "".join(
            char.lower() if char.isascii() else char for char in row.email or ""
        )
        contacts = {
            ("email", email.strip(" ")),
            ("phone", (row.phone or "").strip(" ")),
        }
        contacts -= {
            ("email", ""),
            ("phone", ""),
            ("email", "unknown@example.com"),
            ("phone", "00000000000"),
        }
        edges += [(row.user_id, node) for node in (row.user_id, *contacts)]
    groups = [
        [node for node in group if isinstance(node, int)]
        for group in find_connected_components(edges)
    ]
    return [(user_id, min(group), len(group)) for group in groups for user_id in group]


def assert_links_match_brute_force(spark, folder) -> None:
    expected = link_accounts_by_brute_force(
        Shop(spark, str(folder)).users().current().collect()
    )
    assert max(size for *_, size in expected) > 2
    assert_same_rows(
        buyers.linked_user_accounts(spark, str(folder)).collect(), expected
    )


def test_linked_accounts_on_sample_data(spark, data_root):
    assert_links_match_brute_force(spark, data_root / "sf0.01")


@pytest.mark.usefixtures("tiny_slices")
def test_linked_accounts_with_edge_case_contacts_and_hot_key(spark, tmp_path):
    contacts = [
        (" A@x.example", "1"),
        ("a@X.example ", "2"),
        (None, " 2 "),
        ("É@x.example", None),
        ("é@x.example", "\t1"),
        ("UNKNOWN@example.com", "00000000000"),
        ("unknown@example.com", "00000000000"),
        ("1", " "),
        ("", ""),
        *[(None, "hot")] * 30,
    ]
    users = [
        user(i - 5, email=email, phone=phone)
        for i, (email, phone) in enumerate(contacts)
    ]
    assert_links_match_brute_force(
        spark,
        write_shop(
            tmp_path, source_users=users, user_changes=[make_change(1, "d", users[9])]
        ),
    )


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cancellation_risk_is_calibrated_and_outperforms_amount_baseline(
    spark, data_root, tmp_path
):
    folder = data_root / "sf0.1"
    scores = buyers.order_cancellation_risk(
        spark, str(folder), str(tmp_path)
    ).toPandas()

    changes = (
        pq.read_table(folder / "order_changes.parquet")
        .drop(["old_row"])
        .to_pandas()
        .sort_values("seq")
    )
    placed_orders = (
        changes[changes.op == "c"]
        .drop_duplicates("order_id")
        .query("order_status == 'PENDING'")
    )
    last_cancelled_seq = (
        changes[changes.order_status == "CANCELLED"].groupby("order_id").seq.max()
    )
    orders = placed_orders.merge(scores, on="order_id", validate="one_to_one")
    assert len(orders) == len(placed_orders) == len(scores)
    assert orders.cancelled.equals(orders.order_id.map(last_cancelled_seq) > orders.seq)
    assert (orders.split == "train").equals(orders.change_time < "2024-01-01")

    train = orders[orders.split == "train"]
    test = orders[orders.split == "test"]
    auc = area_under_roc(test.risk, test.cancelled)
    assert train.risk.mean() == pytest.approx(train.cancelled.mean(), abs=0.005)
    assert auc > area_under_roc(test.total_amount.astype(float), test.cancelled)
    (reported_metrics,) = pq.read_table(
        max(tmp_path.glob("quality/batch-*"))
    ).to_pylist()
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_cancellation_risk_handles_nulls_and_empty_training_set(spark, tmp_path):
    edge_case_folder = EdgeCaseShop(seed=6).deliver(tmp_path / "awkward")
    no_history_folder = write_shop(
        tmp_path / "untrained", order_changes=[make_change(1, "c", order(1))]
    )
    for folder in (edge_case_folder, no_history_folder):
        risks = [
            row.risk
            for row in buyers.order_cancellation_risk(spark, str(folder)).collect()
        ]
        assert risks and all(0 <= risk <= 1 for risk in risks)


def assert_good_segments(segments_df) -> None:
    segments_pdf = segments_df.orderBy("total_spend", "user_id").toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "order_count", "total_spend"]].to_numpy(float)
    )
    std = features.std(axis=0)
    features = (features - features.mean(axis=0)) / np.where(std > 1e-9, std, np.inf)

    def squared_distances(labels):
        centroids = np.stack(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(segments_pdf))
    segments = segments_pdf.segment.to_numpy()
    quintiles = indices * 5 // len(segments_pdf)
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances(segments)[indices, segments].sum()
        <= squared_distances(quintiles)[indices, quintiles].sum() + 1e-9
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_converge_with_inertia_no_worse_than_spend_quintiles(
    spark, data_root, scale
):
    assert_good_segments(buyers.buyer_segments(spark, str(data_root / scale)))


def test_segments_when_only_spend_varies_and_quintiles_are_optimal(spark, tmp_path):
    orders = [order(i, i, f"{1.05**i * 100:.2f}") for i in range(100)]
    assert_good_segments(
        buyers.buyer_segments(spark, str(write_shop(tmp_path, source_orders=orders)))
    )


def test_segment_rfm_features_match_expected_values(spark, tmp_path):
    orders = [
        order(1, 1, "10.00", order_time=datetime(2024, 1, 5, 12, 0, 1)),
        order(2, 1, "2.50", order_time=datetime(2023, 12, 1)),
        order(3, 1, "0.00"),
        order(4, 2, "7.00", order_time=datetime(2024, 1, 13, 12)),
        order(5, 2, "99.00"),
    ]
    folder = write_shop(
        tmp_path, source_orders=orders, order_changes=[make_change(1, "d", orders[4])]
    )
    segments_df = buyers.buyer_segments(spark, str(folder))
    features = collect_sorted_rows(
        segments_df, "user_id", "recency_days", "order_count", "total_spend"
    )
    assert features == [(1, 9, 2, 12.5), (2, 2, 1, 7)]


@pytest.mark.parametrize("orders", [[], ORDERS[:1], ORDERS])
def test_segments_with_fewer_buyers_than_clusters(spark, tmp_path, orders):
    rows = buyers.buyer_segments(
        spark, str(write_shop(tmp_path, source_orders=orders))
    ).collect()
    assert {row.user_id for row in rows} == {row["user_id"] for row in orders}
    assert all(0 <= row.segment < 5 and row.recency_days == 0 for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_weekday_mean_baseline(
    spark, data_root, tmp_path, scale
):
    forecast_pdf = buyers.daily_orders_forecast(
        spark, str(data_root / scale), str(tmp_path)
    ).toPandas()
    errors = (
        forecast_pdf[["forecast_orders", "baseline_orders"]]
        .sub(forecast_pdf.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 28 and (forecast_pdf.forecast_orders >= 0).all()
    assert errors.forecast_orders <= 1.05 * errors.baseline_orders
    reported_errors = pq.read_table(max(tmp_path.glob("errors/batch-*"))).to_pandas()
    assert reported_errors.forecast_error.max() == pytest.approx(errors.forecast_orders)


def test_forecast_ignores_outliers_and_does_not_leak_holdout_week(spark):
    start = date(2024, 1, 8)
    counts = {day: 30 if day % 7 >= 5 else 20 for day in range(-28, 0)} | {
        -20: 500,
        0: 999,
    }
    rows = [
        ("HOME", datetime(2024, 1, 8) + timedelta(days=day))
        for day, count in counts.items()
        for _ in range(count)
    ]
    orders_df = spark.createDataFrame(
        rows, "product_category_code string, order_time timestamp_ntz"
    )
    forecast_rows = (
        forecast.backtest(orders_df, start).orderBy("forecast_date").collect()
    )
    home_rows = [row for row in forecast_rows if row.product_category_code == "HOME"]
    assert [row.forecast_orders for row in home_rows] == pytest.approx(
        [20] * 5 + [30] * 2, rel=0.02
    )
    assert [(row.actual_orders, row.baseline_orders) for row in home_rows[:2]] == [
        (999, 20),
        (0, 140),
    ]
    assert (
        all(row[2:] == (0, 0, 0) for row in forecast_rows if row not in home_rows)
        and len(forecast_rows) == 28
    )


def test_forecast_uses_history_before_baseline_window(spark):
    def forecast_weekly_total(old_count: int) -> float:
        counts = {day: 20 if day >= -28 else old_count for day in range(-70, 0)}
        rows = [
            ("HOME", datetime(2024, 1, 8) + timedelta(day))
            for day, count in counts.items()
            for _ in range(count)
        ]
        orders_df = spark.createDataFrame(
            rows, "product_category_code string, order_time timestamp_ntz"
        )
        return sum(
            row.forecast_orders
            for row in forecast.backtest(orders_df, date(2024, 1, 8)).collect()
        )

    assert forecast_weekly_total(20) == pytest.approx(140) != forecast_weekly_total(25)
