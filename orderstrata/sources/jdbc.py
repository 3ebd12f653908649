"""JDBC tables: parallel reads for snapshots and lookups, and upserts for serving."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from orderstrata.schemas import TableSpec

MAX_TEXT_LENGTH = 32_000


@dataclass(frozen=True)
class JdbcTable:
    """An existing database table with a numeric key. Column names are quoted, so they are case-sensitive.

    ``connections`` limits the number of concurrent database connections. ``properties`` holds the credentials.
    """

    spark: SparkSession
    url: str
    name: str
    spec: TableSpec
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_call: int = 1000

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by key range. Filters and projections are pushed down."""
        key_column = f'"{self.spec.id}"'
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.rows_per_call),
        }
        bounds_query = f"(SELECT MIN({key_column}) AS lowest, MAX({key_column}) AS highest FROM {self.name}) bounds"
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            self.name,
            key_column,
            lower_bound or 0,
            upper_bound or 0,
            self.connections,
            properties=properties,
        )
        return df.to(self.spec.schema)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows. Keys must be unique in ``df``.

        Rows are written to a staging table in parallel and applied with a single standard ``MERGE`` (PostgreSQL 15
        or later), so the upsert is atomic for readers.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_call),
        }
        df = df.to(self.spec.schema)
        df.limit(0).write.jdbc(
            self.url, staging_table, properties=dict(self.properties)
        )
        try:
            df.write.jdbc(
                self.url, staging_table, "append", {**self.properties, **options}
            )
            self.execute(self._merge_statement(staging_table))
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, statement: str) -> None:
        """Run one SQL statement in its own transaction."""
        java = self.spark._jvm.java
        connection_properties = java.util.Properties()
        for name, value in self.properties.items():
            connection_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self.url, connection_properties
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _merge_statement(self, staging_table: str) -> str:
        # Spark stages strings as TEXT or CLOB, which not every database implicitly casts to VARCHAR.
        source_exprs = {name: f's."{name}"' for name in self.spec.columns}
        for name in (
            field.name for field in self.spec.schema if field.dataType == StringType()
        ):
            source_exprs[name] = (
                f"CAST({source_exprs[name]} AS VARCHAR({MAX_TEXT_LENGTH}))"
            )
        assignments = ", ".join(
            f'"{name}" = {source_exprs[name]}' for name in self.spec.value_columns
        )
        columns = ", ".join(f'"{name}"' for name in self.spec.columns)
        values = ", ".join(source_exprs.values())
        return (
            f'MERGE INTO {self.name} t USING {staging_table} s ON t."{self.spec.id}" = s."{self.spec.id}"'
            f" WHEN MATCHED THEN UPDATE SET {assignments}"
            f" WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )
