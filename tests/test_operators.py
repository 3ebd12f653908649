"""Test that the skew-safe operators match a plain Python reference and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderstrata.operators.components import connected_components
from orderstrata.operators.joins import null_safe_join, salted_join
from orderstrata.operators.ordered import (
    OrderedGroups,
    max_value,
    adjacent_row,
    row_count,
    min_value,
    total,
)
from orderstrata.operators.ranking import (
    top_n_per_group,
    sort_with_row_number,
    with_rank,
)
from orderstrata.operators.skew import (
    MIN_SLICE_ROWS_SETTING,
    SLICES_PER_PARTITION,
    find_slice_boundaries,
)
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    collect_sorted_rows,
    setting,
)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_slices(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def many_tasks(spark):
    """Disable shuffle partition coalescing and broadcast joins to simulate a large input."""
    with (
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, MIN_SLICE_ROWS_SETTING, "100"),
    ):
        yield


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def generate_skewed_rows(num_rows: int = 400) -> list[tuple]:
    """Generate (id, key, position, value) rows with two hot keys, one of them null, and one hot position."""
    rng = random.Random(5)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([7, rng.randrange(-50, 50)]),
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for row_id in range(num_rows)
    ]


SKEWED_SCHEMA = "id long, key string, position long, value long"


@pytest.mark.usefixtures("any_slices")
@pytest.mark.parametrize("side, sign", [("before", 1), ("after", -1)])
def test_aggregates_cover_strictly_preceding_or_following_rows(spark, side, sign):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(rows, SKEWED_SCHEMA)
    scan = getattr(OrderedGroups(df, ["key"], "position"), side)
    result_df = scan(
        df,
        rows=row_count(),
        sum=total("value"),
        min=min_value("value"),
        max=max_value("value"),
    )

    expected = []
    for row in rows:
        window_values = [
            value
            for _, key, position, value in rows
            if key == row[1] and sign * position < sign * row[2]
        ]
        non_null = [value for value in window_values if value is not None]
        expected.append(
            (
                *row,
                len(window_values),
                sum(non_null),
                min(non_null, default=None),
                max(non_null, default=None),
            )
        )
    assert_same_rows(
        result_df.select(*df.columns, "rows", "sum", "min", "max").collect(), expected
    )


@pytest.mark.usefixtures("any_slices")
@pytest.mark.parametrize("copies_of_one_row", [0, 200])
def test_adjacent_rows_are_found_across_slices(spark, copies_of_one_row):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(rows * 2 + rows[:1] * copies_of_one_row, SKEWED_SCHEMA)
    groups = OrderedGroups(df, ["key"], "id", drop_copies=True)
    result_df = groups.after(
        groups.before(df, previous=adjacent_row("id")), following=adjacent_row("id")
    )

    expected = []
    for row_id, key, *_ in rows:
        ids_in_group = [
            other_id for other_id, other_key, *_ in rows if other_key == key
        ]
        preceding_ids = [i for i in ids_in_group if i < row_id]
        following_ids = [i for i in ids_in_group if i > row_id]
        expected.append(
            (row_id, max(preceding_ids, default=None), min(following_ids, default=None))
        )
    assert_same_rows(
        result_df.select("id", "previous.id", "following.id").collect(), expected
    )


@pytest.mark.usefixtures("tiny_slices")
def test_unrepresentative_sample_does_not_affect_ranks(spark):
    df = spark.createDataFrame(generate_skewed_rows(), SKEWED_SCHEMA)
    sample_df = spark.range(300).selectExpr("'cold 3' AS key", "id - 150 AS position")
    assert collect_sorted_rows(
        with_rank(df, OrderedGroups(sample_df, ["key"], "position"), "rank"),
        "id",
        "rank",
    ) == collect_sorted_rows(
        df.selectExpr("id", "rank() OVER (PARTITION BY key ORDER BY position DESC)")
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("value", ["id", "0L"], ids=["distinct values", "one value"])
def test_ranking_spreads_hot_key_across_partitions(spark, value):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key", f"{value} AS value"
    )
    assert (
        get_max_partition_share(
            with_rank(df, OrderedGroups(df, ["key"], "value"), "rank")
        )
        < 0.1
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    fact_df = spark.range(30_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    dim_df = spark.range(4000).selectExpr("id AS key", "-id AS label")
    assert get_max_partition_share(fact_df.join(dim_df, "key", "left")) > 0.33
    assert (
        get_max_partition_share(
            salted_join(fact_df, dim_df, "key", "left", spread_by="id")
        )
        < 0.1
    )


@pytest.mark.usefixtures("many_tasks")
def test_slice_boundary_count_does_not_grow_with_input_size(spark):
    for num_rows in (100_000, 3_000_000):
        boundaries = find_slice_boundaries(
            spark.range(num_rows).selectExpr("id", "id < 0 AS key"),
            ["key"],
            F.col("id"),
        )
        assert boundaries.most_per_group == pytest.approx(
            32 * SLICES_PER_PARTITION, rel=0.1
        )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.createDataFrame(generate_skewed_rows(), SKEWED_SCHEMA)
    dim_df = spark.createDataFrame(
        [("hot", 1), ("cold 3", 2), (None, 3), ("unused", 4)], "key string, label int"
    )
    salted_df = salted_join(fact_df, dim_df, "key", how, spread_by="id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_null_safe_full_join_matches_nulls_and_keeps_keys_from_both_sides(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert_same_rows(
        joined_df.collect(), [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    )


def test_top_n_per_group_keeps_ties_and_leaves_rank_gaps(spark):
    df = spark.createDataFrame(generate_skewed_rows(), SKEWED_SCHEMA)
    ranked_df = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY position DESC) AS rank"
    )
    assert collect_sorted_rows(
        top_n_per_group(df, ["key"], "position", "rank", 3)
    ) == collect_sorted_rows(ranked_df.filter("rank <= 3"))


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("count", [0, 5, 3000])
def test_row_numbers_are_consecutive_across_partitions(spark, count):
    values = random.Random(1).sample(range(-(10**12), 10**12), count)
    numbered_df = sort_with_row_number(
        spark.createDataFrame([(value,) for value in values], "value long"),
        "value",
        "n",
    )
    assert numbered_df.collect() == list(enumerate(sorted(values), start=1))


@pytest.mark.usefixtures("any_slices")
def test_connected_components_on_chain_star_and_edge_cases(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(-1, leaf) for leaf in range(1000, 1100)]
    edge_cases = [
        (2**62, -(2**62)),
        (500, 501),
        (501, 500),
        (501, 502),
        (502, 500),
        (500, 500),
    ]
    edges = chain + star + edge_cases
    assignments = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert len(assignments) == len(dict(assignments))
    assert find_connected_components(assignments) == find_connected_components(edges)


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(
            spark.createDataFrame([(1, 1)], "a long, b long")
        ).collect()
        == []
    )
