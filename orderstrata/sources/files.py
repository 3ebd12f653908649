"""Utilities for Parquet folders on the cluster's file system.

Like Structured Streaming checkpoints, folders are published by renaming, so the file system must support atomic
renames. This module never overwrites or deletes files.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderstrata.operators.unions import empty_dataframe

MAX_BATCH_BYTES_SETTING = "spark.orderstrata.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 256 * 2**30


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker folder to record that an event occurred."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def publish(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Atomically write ``rows`` to ``path`` as Parquet. Does nothing if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    if file_system.exists(hadoop_path):
        return
    # Readers skip names that start with an underscore, so a failed write never exposes partial output.
    staging_path = f"{hadoop_path.getParent().toString()}/_staging-{uuid.uuid4().hex}"
    rows.write.parquet(staging_path, partitionBy=partition_by)
    if not file_system.rename(
        _resolve_hadoop_path(rows.sparkSession, staging_path)[1], hadoop_path
    ):
        raise OSError(f"Could not rename {staging_path} to {path}")


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def stream_parquet(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Stream all existing and new Parquet files matching a glob pattern, regardless of file age."""
    max_batch_bytes = spark.conf.get(
        MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)
    )
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d")
        .parquet(pattern)
    )
