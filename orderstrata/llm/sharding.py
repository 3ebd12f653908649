"""Sharding by vector bin packing: balance bytes, tokens and rows across shards while co-locating identical texts.

Rows are grouped by text. A group's load is its share of the corpus in each of the three dimensions. In descending order
of load, each group is assigned to the shard that maximizes the dot product of the group's load and the shard's
remaining capacity (Panigrahy et al., 2011).

This heuristic is sequential, so it runs in two phases. The few heavy groups are assigned in a single task. The rest are
hash-partitioned into lanes, and each lane independently fills its share of every shard's remaining capacity.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstrata.llm.tables import Materializer, scratch_tables
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    group_sorted_batches,
    map_batches,
)
from orderstrata.operators.ordered import OrderedGroups, row_count
from orderstrata.session import materialized

ROW_OVERHEAD_BYTES = 16
# A group is heavy above this fraction of a shard's capacity, so there are fewer than 3 * 64 heavy groups per shard.
HEAVY_GROUP_FRACTION = 1 / 64
# Each lane needs enough groups per shard to balance out its large groups.
LANE_ROWS_PER_SHARD = 100
# Upper bound on lanes * shards, which is the size of the slot offset table.
MAX_LANE_CELLS = 1_000_000

_LOAD_COLUMNS = ("byte_share", "token_share", "row_share")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    weights: Sequence[float] = (3.0, 1.0, 1.0),
    carry: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``shard`` and ``slot`` (0-based index in the shard) for each input row.

    ``size`` is the text's UTF-8 byte length plus 16. ``tokens`` is any count expression and defaults to the word count.
    ``weights`` scale bytes, tokens and rows, setting their priority when not all three can be balanced. ``carry`` is
    passed through as the ``carried`` column.

    A group that exceeds a shard's capacity is assigned row by row, even if its rows are identical. Null texts are
    treated as empty and null token counts as 0. Rows with a null or duplicate id each get a slot. Input order only
    affects how rows with the same id and text are arranged among their slots.
    """
    if num_shards < 1 or min(weights) <= 0:
        raise ValueError("The number of shards and the weights must be positive")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = (
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) if tokens is None else tokens
    )
    doc_stats = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
        *([] if carry is None else [carry.alias("carried")]),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    capacity = np.array(weights, float) / num_shards
    with scratch_tables(docs.sparkSession) as materialize:
        df = materialize(doc_stats)
        *totals, num_ids = df.agg(
            F.sum("size"), F.sum("tokens"), F.count("*"), F.count_distinct("doc_id")
        ).first()
        df = (
            _number_duplicates(df, materialize)
            if num_ids < totals[2]
            else df.withColumn("copy", F.expr("bigint(NULL)"))
        )
        dimensions = zip(
            _LOAD_COLUMNS,
            (F.col("size"), F.col("tokens"), F.lit(1)),
            weights,
            totals,
            strict=True,
        )
        df = df.withColumns(
            {
                name: amount * (weight / (total or 1))
                for name, amount, weight, total in dimensions
            }
        )

        heavy_groups = materialize(_place_heavy_groups(df, capacity, num_shards))
        free_capacity = np.tile(capacity, (num_shards, 1))
        for shard, *load in (
            heavy_groups.filter("pinned >= 0")
            .groupBy("pinned")
            .sum(*_LOAD_COLUMNS)
            .collect()
        ):
            free_capacity[shard] -= load

        num_lanes = max(
            1,
            min(
                totals[2] // (LANE_ROWS_PER_SHARD * num_shards),
                MAX_LANE_CELLS // num_shards,
            ),
        )
        output_fields = [field for field in doc_stats.schema if field.name != "digest"]
        schema = StructType(
            [*output_fields, *StructType.fromDDL("lane int, shard int, slot long")]
        )
        assigned = materialize(
            map_batches(
                _assign_lanes(df, heavy_groups, num_lanes),
                partial(_assign_lane_shards, room=free_capacity / num_lanes),
                schema,
            )
        )
        return materialized(
            _assign_global_slots(assigned).select(
                *(field.name for field in output_fields), "shard", "slot"
            )
        )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, tokens: Column | None = None
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with columns ``slot`` and ``document`` (the input row)."""
    assigned = assign_shards(docs, num_shards, tokens, carry=F.struct("*"))
    ordered = assigned.select(
        "shard", "slot", F.col("carried").alias("document")
    ).orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def _number_duplicates(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Add a ``copy`` number to distinguish rows with the same id and text. Large groups are numbered in parallel."""
    df = materialize(df.withColumn("position", F.monotonically_increasing_id()))
    return materialize(
        OrderedGroups(df, ["doc_id", "digest"], "position")
        .before(df, copy=row_count())
        .drop("position")
    )


def _place(loads: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Greedily assign each load to a shard, subtracting it in place from ``room``, the remaining capacity per shard."""
    assignments = np.empty(len(loads), np.int32)
    for i, load in enumerate(loads):
        assignments[i] = shard = room.dot(load).argmax()
        room[shard] -= load
    return assignments


def _to_load_matrix(columns: Columns) -> np.ndarray:
    return np.column_stack([columns[name].to_numpy() for name in _LOAD_COLUMNS])


def _total_load_desc() -> Column:
    return F.expr(" + ".join(_LOAD_COLUMNS)).desc()


def _place_heavy_groups(
    df: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Return the heavy groups with their shard in ``pinned``, or -1 if a group exceeds a shard's capacity."""
    groups = df.groupBy("digest").agg(
        *((F.max(name) * F.count("*")).alias(name) for name in _LOAD_COLUMNS)
    )
    shard_fraction = F.greatest(
        *(
            F.col(name) / limit
            for name, limit in zip(_LOAD_COLUMNS, capacity.tolist(), strict=True)
        )
    )
    heavy_groups = (
        groups.filter(shard_fraction > HEAVY_GROUP_FRACTION)
        .repartition(1)
        .sortWithinPartitions(_total_load_desc(), "digest")
    )

    def pin_groups(batches: Batches) -> Iterator[Columns]:
        free_capacity = np.tile(capacity, (num_shards, 1))
        for columns in map(columns_of, batches):
            loads = _to_load_matrix(columns)
            fits = (loads <= capacity * (1 + 1e-9)).all(axis=1)
            pinned = np.full(len(loads), -1, np.int32)
            pinned[fits] = _place(loads[fits], free_capacity)
            yield columns | {"pinned": pinned}

    return map_batches(
        heavy_groups,
        pin_groups,
        StructType([*heavy_groups.schema, *StructType.fromDDL("pinned int")]),
    )


def _assign_lanes(df: DataFrame, heavy_groups: DataFrame, num_lanes: int) -> DataFrame:
    """Hash-partition rows into lanes, sorted by group load. Rows of heavy groups are distributed individually."""
    partitioned = (
        df.join(F.broadcast(heavy_groups.select("digest", "pinned")), "digest", "left")
        .withColumn("single", F.expr("IF(pinned IS NULL, NULL, struct(doc_id, copy))"))
        .withColumn("lane", F.expr(f"int(pmod(xxhash64(digest, single), {num_lanes}))"))
        .repartition(num_lanes, "lane")
    )
    group_window = Window.partitionBy("lane", "digest", "single")
    with_loads = partitioned.withColumns(
        {name: F.sum(name).over(group_window) for name in _LOAD_COLUMNS}
        | {
            "member": F.row_number().over(group_window.orderBy("doc_id")),
            "pinned": F.coalesce("pinned", F.lit(-1)),
        }
    )
    return with_loads.sortWithinPartitions(
        "lane", _total_load_desc(), "digest", "single", "member"
    ).drop("digest", "single")


def _assign_lane_shards(batches: Batches, room: np.ndarray) -> Iterator[Columns]:
    """Assign each row a shard and a lane-local slot. ``room`` is the capacity available to each lane per shard."""
    for _, lane_batches in group_sorted_batches(batches, "lane"):
        free_capacity = room.copy()
        next_slots = [0] * len(room)
        current_shard = -1
        for columns in map(columns_of, lane_batches):
            is_group_start = columns["member"].to_numpy() == 1
            group_shards = columns["pinned"].to_numpy()[is_group_start]
            group_shards[group_shards < 0] = _place(
                _to_load_matrix(columns)[is_group_start][group_shards < 0],
                free_capacity,
            )
            row_shards = np.append(current_shard, group_shards)[
                np.cumsum(is_group_start)
            ].tolist()
            current_shard = row_shards[-1]
            slots = []
            for shard in row_shards:
                slots.append(next_slots[shard])
                next_slots[shard] += 1
            yield columns | {"shard": row_shards, "slot": slots}


def _assign_global_slots(assigned: DataFrame) -> DataFrame:
    """Convert lane-local slots to shard-wide slots by adding the shard's row count from all preceding lanes."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_counts = assigned.groupBy("shard", "lane").count()
    slot_offsets = lane_counts.select(
        "shard", "lane", (running_count - F.col("count")).alias("shift")
    )
    return assigned.join(F.broadcast(slot_offsets), ["shard", "lane"]).withColumn(
        "slot", F.expr("slot + shift")
    )
