"""Unions of DataFrames with different schemas. Missing columns are filled with nulls."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer see it is empty and prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(**feeds: DataFrame) -> DataFrame:
    """Union the DataFrames, adding a leading ``feed`` column with each one's keyword argument name."""
    return union_all(
        *[df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()]
    )
