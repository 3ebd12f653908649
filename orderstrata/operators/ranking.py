"""Ranking, top-N and row numbering operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.operators.joins import null_safe_join
from orderstrata.operators.ordered import OrderedGroups, row_count
from orderstrata.session import checkpoint_dataframe


def with_rank(df: DataFrame, groups: OrderedGroups, rank_col: str) -> DataFrame:
    """Add each row's descending rank within its group. As with SQL ``RANK``, ties share a rank and leave a gap."""
    return groups.after(df, **{rank_col: row_count()}).withColumn(
        rank_col, F.expr(f"CAST({rank_col} + 1 AS INT)")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str, n: int
) -> DataFrame:
    """Return the rows ranked in the top ``n`` of each group, including ties, with their rank.

    Ranking distinct values instead of rows lets each task emit at most ``n`` values per group, regardless of how
    many rows tie.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    ranks = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_ties"))
        .withColumn("_place", F.row_number().over(window))
        .filter(f"_place <= {n}")
        .withColumn(rank_col, F.sum("_ties").over(window) - F.expr("_ties - 1"))
        .filter(f"{rank_col} <= {n}")
        .select(*keys, value_col, F.col(rank_col).cast("int"))
    )
    return null_safe_join(df, ranks, [*keys, value_col], "inner")


def sort_with_row_number(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Sort globally and add 1-based row numbers. The result remains sorted across partitions."""
    # Range partition bounds are sampled, so checkpoint the sort before counting the rows in each partition.
    sorted_df = checkpoint_dataframe(df.orderBy(order_col)).withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_counter": F.monotonically_increasing_id(),
        }
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_counter"), F.count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition, first_counter, num_rows in sorted(partition_stats):
        offsets[partition] = next_row_number - first_counter
        next_row_number += num_rows
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        f"_counter + array({offsets_sql})[_partition] AS {output_col}", *df.columns
    )
