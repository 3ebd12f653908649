"""Skew detection for groups that are too large for a single task.

A *slice* is the largest portion of a group that one task should process: a quarter of the average shuffle partition,
but at least ``spark.orderstrata.minSliceRows`` rows. Group sizes are estimated from a sample. The estimate only
affects how rows are distributed across tasks; results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SLICE_ROWS_SETTING = "spark.orderstrata.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 150_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 50
MAX_SLICES = 16_384


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split oversized groups into slices.

    ``table`` holds each oversized group's keys, ``_group`` id, sorted distinct boundaries (``_cuts``) and slice
    count (``_slices``). ``has_large_ties`` is true if a single order value fills an entire slice.
    """

    table: DataFrame
    most_per_group: int
    has_large_ties: bool


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Column
) -> SliceBoundaries | None:
    """Return the ``order`` values that split the oversized groups of ``df`` into slices, or None if there are none.

    Regardless of input size, the sample is limited to about ``MAX_SLICES * SAMPLES_PER_SLICE`` rows and the table
    to about ``MAX_SLICES`` boundaries, so the table is safe to broadcast.
    """
    spark = df.sparkSession
    target_slices = min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    num_rows = df.count()
    slice_rows = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        num_rows // target_slices + 1,
    )
    if num_rows <= slice_rows:
        return None

    step = min(SAMPLES_PER_SLICE, slice_rows)
    boundaries_df = (
        df.select(*keys, order.alias("_value"))
        .sample(step / slice_rows, seed=0)
        .withColumn(
            "_position",
            F.row_number().over(Window.partitionBy(*keys).orderBy("_value")),
        )
        .filter(f"_position % {step} = 0")
        .groupBy(*keys)
        .agg(
            F.expr("sort_array(collect_set(_value)) AS _cuts"),
            F.expr("int(count(*)) + 1 AS _slices"),
        )
        .withColumn("_group", F.monotonically_increasing_id())
    )
    # Collect to the driver once so that every stage and task retry sees the same boundaries.
    arrow_table = boundaries_df.toArrow()
    counts = [
        (len(group["_cuts"]), group["_slices"])
        for group in arrow_table.select(["_cuts", "_slices"]).to_pylist()
    ]
    if not counts:
        return None
    return SliceBoundaries(
        table=F.broadcast(spark.createDataFrame(arrow_table, boundaries_df.schema)),
        most_per_group=max(num_boundaries for num_boundaries, _ in counts),
        has_large_ties=any(
            num_boundaries + 1 < num_slices for num_boundaries, num_slices in counts
        ),
    )
