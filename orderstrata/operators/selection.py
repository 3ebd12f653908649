"""Filters that restrict a large table to the rows affected by a batch, choosing a strategy by batch size.

A short list of values becomes an ``IN`` predicate that is pushed down to the scan. Larger sets use a semi-join.
Materialize or cache the values so that Spark knows their size and can broadcast them instead of shuffling the table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.operators.joins import null_safe_join

MAX_LISTED_VALUES = 256

RowFilter = Callable[[DataFrame], DataFrame]


def make_value_filter(values_df: DataFrame, exactly: bool = True) -> RowFilter:
    """Build a null-safe filter that keeps rows matching ``values_df`` on its single column.

    Callers that join afterwards can pass ``exactly=False`` to use predicate pushdown only, which may keep extra rows.
    """
    predicate = _build_isin_predicate(values_df)
    if predicate is not None:
        return lambda df: df.filter(predicate)
    if not exactly:
        return lambda df: df
    # A null-safe join reshuffles both sides, which lets adaptive query execution split skewed partitions.
    return lambda df: null_safe_join(df, values_df, values_df.columns, "left_semi")


def make_id_filter(ids: DataFrame) -> RowFilter:
    """Like ``make_value_filter`` for a single non-null column, but also limits the scan to the min/max id range.

    Ids are assigned sequentially and most changes affect recent rows, so the range predicate prunes older files.
    """
    (id_col,) = ids.columns
    predicate = _build_isin_predicate(ids)
    if predicate is not None:
        return lambda df: df.filter(predicate)
    in_range = F.col(id_col).between(*ids.agg(F.min(id_col), F.max(id_col)).first())
    return lambda df: null_safe_join(df.filter(in_range), ids, [id_col], "left_semi")


def _build_isin_predicate(values_df: DataFrame) -> Column | None:
    values = [value for (value,) in values_df.take(MAX_LISTED_VALUES + 1)]
    if len(values) > MAX_LISTED_VALUES:
        return None
    column = F.col(values_df.columns[0])
    predicate = column.isin([value for value in values if value is not None])
    return predicate | column.isNull() if None in values else predicate
