"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized code needs dozens of bytes of memory per byte of text, so text is processed in slices of about this size.
SLICE_BYTES = 1 << 20
# Several off-heap copies of a batch exist while it is transferred to a worker. Spark's default limit is 64 MiB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured, and add this package to the workers' ``PYTHONPATH``
    in local mode. On a cluster, the package must be installed."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to Arrow array, NumPy array or list."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [_as_array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )
        # Workers are reused across tasks, and their memory pools would otherwise stay at peak size.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def _as_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def columns_of(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def text_slices(*texts: pa.Array) -> list[slice]:
    """Return row slices holding about ``SLICE_BYTES`` of text each. A row is never split, regardless of its size."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return [
        slice(start, end)
        for start, end in itertools.pairwise([*slice_starts, len(sizes)])
    ]


def slice_batches(batches: Batches, *column_names: str) -> Batches:
    for batch in batches:
        for row_slice in text_slices(*(batch[name] for name in column_names)):
            yield batch[row_slice]


def group_sorted_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group rows into ``(key value, batches)`` pairs. Input must be sorted by the integer column ``key``."""

    def split_by_key() -> Batches:
        for batch in batches:
            _, group_starts = np.unique(batch[key].to_numpy(), return_index=True)
            for start, end in itertools.pairwise([*group_starts.tolist(), len(batch)]):
                yield batch[start:end]

    return itertools.groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())
