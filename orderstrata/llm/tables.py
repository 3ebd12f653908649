"""Helpers for operator input columns and for intermediate tables that survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.session import resolve_work_folder

Materializer = Callable[[DataFrame], DataFrame]


def sanitize_utf8(column_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))


def has_duplicates(df: DataFrame, key: str) -> bool:
    """Return whether any non-null key is duplicated. Checking first avoids a full-row shuffle when keys are unique."""
    return (
        not df.groupBy(key).count().filter(f"{key} IS NOT NULL AND count > 1").isEmpty()
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet, truncating its lineage and giving Spark its size.

    Tables are written to a new directory under ``spark.checkpoint.dir``, which is deleted when the context exits.
    """
    scratch_dir = resolve_work_folder(spark)
    table_ids = itertools.count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
