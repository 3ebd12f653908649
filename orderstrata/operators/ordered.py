"""Skew-tolerant window functions.

A Spark window sorts each group in a single task. ``OrderedGroups`` range-partitions oversized groups into slices
on the order column, evaluates the window on each slice in parallel, and combines each row's result with an aggregate
of the preceding slices. When no group is oversized, the plan is a single standard window.
"""

import copy
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderstrata.operators.joins import null_safe_join
from orderstrata.operators.skew import find_slice_boundaries


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the first row per key. Each task drops its other rows before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("_first", row_number).filter("_first = 1").drop("_first")


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over preceding or following rows that can be computed per slice and then merged."""

    within_slice: Callable[[WindowSpec], Column]
    of_slice: Column
    across_slices: Callable[[str], Column]
    combine: Callable[[str, str], Column]


def _over_preceding_range(aggregate: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )


def _add_carry(within: str, carried: str) -> Column:
    return F.expr(f"{within} + coalesce({carried}, 0)")


def row_count() -> WindowMeasure:
    """Count the rows in the window frame. Requires deduplicated input."""
    return WindowMeasure(
        lambda window: F.rank().over(window).cast("long") - 1,
        F.count("*"),
        F.sum,
        _add_carry,
    )


def total(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over the window frame (0 if empty). Requires an integer order column and deduplicated input."""
    running_sum = _over_preceding_range(F.sum(value))
    return WindowMeasure(
        lambda window: F.coalesce(running_sum(window), F.lit(0)),
        F.sum(value),
        F.sum,
        _add_carry,
    )


def min_value(value: Column | str) -> WindowMeasure:
    """Take the minimum non-null value in the window frame. Requires an integer order column."""
    return WindowMeasure(
        _over_preceding_range(F.min(value)), F.min(value), F.min, F.least
    )


def max_value(value: Column | str) -> WindowMeasure:
    """Take the maximum non-null value in the window frame. Requires an integer order column."""
    return WindowMeasure(
        _over_preceding_range(F.max(value)), F.max(value), F.max, F.greatest
    )


def adjacent_row(*columns: str) -> WindowMeasure:
    """Take the lag/lead row's ``columns`` as a struct (null if absent). Only duplicates may share an order value."""
    row = F.struct(*columns)
    return WindowMeasure(F.lag(row).over, F.max_by(row, "_order"), F.last, F.coalesce)


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by the numeric, non-null column ``order``.

    ``like`` is sampled to detect oversized groups. It can differ from the DataFrame that is scanned later: the raw
    input is a good choice when that DataFrame is expensive to compute.

    With ``drop_copies``, rows in a group that share an order value are treated as duplicates, and only one is kept.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: str,
        drop_copies: bool = False,
    ):
        self.keys = list(keys)
        self.order = order
        self.drop_copies = drop_copies
        self._cuts = find_slice_boundaries(like, keys, F.col(order))

    def subgroups(self, like: DataFrame, *extra_keys: str) -> "OrderedGroups":
        """Subdivide the groups by ``extra_keys``, keeping the order. Samples only if a parent group is oversized."""
        subgroups = copy.copy(self)
        subgroups.keys = [*self.keys, *extra_keys]
        subgroups._cuts = self._cuts and find_slice_boundaries(
            like, subgroups.keys, F.col(self.order)
        )
        return subgroups

    def before(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, computed over the group's rows with a strictly smaller order value."""
        return self._scan(rows, measures, "+")

    def after(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, computed over the group's rows with a strictly larger order value."""
        return self._scan(rows, measures, "-")

    def _scan(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure], sign: str
    ) -> DataFrame:
        rows = rows.withColumn("_order", F.expr(f"{sign}{self.order}"))
        if self._cuts is None:
            return self._windowed(rows, measures, self.keys)
        if self.drop_copies and self._cuts.has_large_ties:
            rows = first_per_key(rows, [*self.keys, self.order], self.order)

        carry_df = self._carried(rows, measures, sign)
        return (
            self._windowed(
                self._with_slices(rows), measures, [*self.keys, "_slice", "_salt"]
            )
            .join(F.broadcast(carry_df), ["_group", "_slice"], "left")
            .withColumns(
                {
                    name: measure.combine(name, f"_carried_{name}")
                    for name, measure in measures.items()
                }
            )
            .drop("_salt", *carry_df.columns)
        )

    def _windowed(
        self,
        rows: DataFrame,
        measures: Mapping[str, WindowMeasure],
        keys: Sequence[str],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("_order")
        is_duplicate = (
            F.equal_null(F.lag("_order").over(window), "_order")
            if self.drop_copies
            else F.lit(False)
        )
        columns = {
            name: measure.within_slice(window) for name, measure in measures.items()
        }
        return (
            rows.withColumns({**columns, "_is_copy": is_duplicate})
            .filter("NOT _is_copy")
            .drop("_order", "_is_copy")
        )

    def _carried(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure], sign: str
    ) -> DataFrame:
        """Aggregate the preceding slices for each slice. The result is bounded: at most three rows per boundary."""
        # The optimizer pushes this semi-join down toward the scan, so only oversized groups are recomputed.
        oversized = null_safe_join(rows, self._cuts.table, self.keys, "left_semi")
        window = Window.partitionBy("_group").orderBy(F.expr(f"{sign}_slice"))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        columns = {
            f"_carried_{name}": measure.across_slices(name).over(window)
            for name, measure in measures.items()
        }
        return (
            self._with_slices(oversized)
            .groupBy("_group", "_slice")
            .agg(*[measure.of_slice.alias(name) for name, measure in measures.items()])
            .withColumns(columns)
            .drop(*measures)
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Assign slice numbers: even for rows between boundaries, odd for rows equal to a boundary.

        A very frequent order value is always a boundary. Tied rows are outside each other's frames, so they are salted.
        """
        tie_salt = (
            F.xxhash64(*rows.columns)
            if self._cuts.has_large_ties and not self.drop_copies
            else F.lit(0)
        )
        boundaries = self._cuts.table.select(*self.keys, "_group", "_cuts")
        joined = null_safe_join(rows, boundaries, self.keys, "left").withColumn(
            "_below", F.lit(0)
        )
        # Binary search for the number of boundaries below the row's order value, with one projection per step.
        for power in reversed(range(self._cuts.most_per_group.bit_length())):
            step = 2**power
            is_above = f"get(_cuts, _below + {step - 1}) < {self.order}"
            joined = joined.withColumn(
                "_below", F.expr(f"IF({is_above}, _below + {step}, _below)")
            )
        on_boundary = f"get(_cuts, _below) = {self.order}"
        return joined.withColumns(
            {
                "_slice": F.expr(f"2 * _below + IF({on_boundary}, 1, 0)"),
                "_salt": F.when(F.expr(on_boundary), tie_salt),
            }
        ).drop("_cuts", "_below")
