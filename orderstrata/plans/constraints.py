"""NOT NULL and length constraints of the source and serving databases."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstrata.functions.json_records import decode
from orderstrata.operators.changelog import deduplicate

NOT_NULL, TOO_LONG = "not_null", "too_long"


@dataclass(frozen=True)
class Constraints:
    """Constraints on the struct column ``row``. Lengths are in code points, after trimming the ``trimmed`` columns."""

    required: tuple[str, ...]
    max_lengths: Mapping[str, int]
    trimmed: tuple[str, ...] = ()

    def _length(self, name: str) -> str:
        return (
            f"length(trim(row.{name}))"
            if name in self.trimmed
            else f"length(row.{name})"
        )

    def _checks(self) -> list[tuple[str, str, str, str]]:
        """Return a (violation condition SQL, column name, rule, length SQL) tuple for each constraint."""
        return [
            (f"row.{name} IS NULL", name, NOT_NULL, "int(NULL)")
            for name in self.required
        ] + [
            (f"{self._length(name)} > {limit}", name, TOO_LONG, self._length(name))
            for name, limit in self.max_lengths.items()
        ]

    def breaks(self, *rules: str) -> Column:
        """Return a predicate that is true when the row violates any constraint of the given rule types."""
        return F.expr(
            " OR ".join(
                condition for condition, _, rule, _ in self._checks() if rule in rules
            )
        )

    def violations(self) -> Column:
        """Return an array with the ``column_name``, ``rule`` and ``actual_length`` of each violation."""
        violations_sql = ", ".join(
            f"IF({condition}, struct('{name}' AS column_name, '{rule}' AS rule, {length} AS actual_length), NULL)"
            for condition, name, rule, length in self._checks()
        )
        return F.expr(f"array_compact(array({violations_sql}))")


# NOT NULL columns and VARCHAR lengths of the source order table and the serving table.
SOURCE_ORDER_CONSTRAINTS = Constraints(
    required=(
        "order_id",
        "user_id",
        "product_name",
        "quantity",
        "unit_price",
        "total_amount",
    ),
    max_lengths={"product_name": 200, "product_category": 100, "order_status": 20},
)
SERVING_ORDER_CONSTRAINTS = replace(SOURCE_ORDER_CONSTRAINTS, trimmed=("product_name",))
SERVING_USER_CONSTRAINTS = Constraints(
    required=("user_id",),
    max_lengths={"username": 100, "email": 200, "phone": 20, "city": 50},
)
SERVING_ROW_CONSTRAINTS = replace(
    SOURCE_ORDER_CONSTRAINTS,
    max_lengths={
        **SOURCE_ORDER_CONSTRAINTS.max_lengths,
        **SERVING_USER_CONSTRAINTS.max_lengths,
    },
)


def with_constraint_violations(serving_df: DataFrame) -> DataFrame:
    """Add ``refused_columns``: the sorted, comma-separated columns that violate serving constraints (null if none)."""
    invalid_columns = F.array_join(
        F.array_sort(SERVING_ROW_CONSTRAINTS.violations()["column_name"]), ","
    )
    with_row_struct = serving_df.withColumn("row", F.struct("*"))
    return with_row_struct.withColumn(
        "refused_columns", F.nullif(invalid_columns, F.lit(""))
    ).drop("row")


def find_invalid_records(
    records: DataFrame, schema: StructType, constraints: Constraints
) -> DataFrame:
    """Return parseable topic records that violate a constraint, deduplicated, with their raw value and ``reasons``."""
    parsed_df = decode(records, "record_value", schema).filter("row IS NOT NULL")
    invalid_df = parsed_df.filter(constraints.breaks(NOT_NULL, TOO_LONG))
    return deduplicate(
        invalid_df.select(
            "seq", "record_value", constraints.violations().alias("reasons")
        )
    )
