"""Kafka topics as an alternative to file logs. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SHARDS = 2**16


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a topic from its earliest offset, as records that jobs can consume in place of a file log."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return to_records(spark.readStream.format("kafka").options(**options).load())


def to_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records.

    Offsets are only unique within a partition, so ``seq`` combines offset and partition. Each key maps to one
    partition, which preserves per-key ordering.
    """
    return messages.selectExpr(
        f"(offset + 1) * {MAX_SHARDS} + partition AS seq",
        "partition AS shard",
        "CAST(timestamp AS TIMESTAMP_NTZ) AS append_time",
        "string(key) AS record_key",
        "string(value) AS record_value",
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Convert log records to Kafka messages.

    Repartitions by key so that a single task sends each key's records in ``seq`` order. Records with a null key are
    distributed across partitions.
    """
    sorted_df = records.repartition(
        "record_key", F.expr("nvl2(record_key, NULL, seq)")
    ).sortWithinPartitions("seq")
    return sorted_df.selectExpr("record_key AS key", "record_value AS value")


def send_to_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Write log records to a Kafka topic. Tombstones keep their null values so the topic can be compacted."""
    to_messages(records).write.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, "topic": topic}
    ).save()
