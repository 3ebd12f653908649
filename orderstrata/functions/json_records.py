"""Serialize rows to JSON log records and parse untrusted JSON into typed columns.

``from_json`` alone is too permissive for untrusted input: it coerces numbers to strings and strings to decimals,
and it ignores trailing content after the first object. Such fields are therefore parsed as variants, which preserve
their JSON type, and are cast only from the type that the target column allows. A record is *valid* if it is exactly
one JSON object in which every schema field is missing, null or convertible.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d\d?\d?)?\z"
_DECIMAL_PATTERN = r"^[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d\d?)?\z"
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLISECOND = -62_135_596_800_000
_LAST_MILLISECOND = 253_402_300_799_999


def epoch_millis_to_timestamp_sql(millis: str) -> str:
    """Build SQL that converts epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    in_range = f"{millis} BETWEEN {_FIRST_MILLISECOND} AND {_LAST_MILLISECOND}"
    return f"IF({in_range}, timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1970-01-01'), NULL)"


def variant_to_integer_sql(variant: str, sql_type: str) -> str:
    """Build SQL that casts an integral variant (e.g. 2, 2.0 or 1.2E+3) to ``sql_type``. Other values become null."""
    json_text = f"to_json({variant})"
    # Numbers in scientific notation are parsed as doubles, which are exact only below 2 ** 53.
    as_double = f"try_cast({json_text} AS DOUBLE)"
    is_exact = f"schema_of_variant({variant}) = 'DOUBLE' AND {as_double} % 1 = 0 AND abs({as_double}) < {2**53}"
    return f"coalesce(try_cast({json_text} AS {sql_type}), IF({is_exact}, try_cast({as_double} AS {sql_type}), NULL))"


@dataclass(frozen=True)
class FieldParser:
    """The intermediate type to parse a field as, and a SQL template that converts ``{value}`` or returns null."""

    parsed_as: str
    conversion: str = "{value}"


_VARIANT_TO_STRING_SQL = (
    "IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"
)
_INTEGER_PARSER = FieldParser("variant", variant_to_integer_sql("{value}", "{type}"))
_MICROS_TO_MILLIS_SQL = f"bigint(floor(CAST({variant_to_integer_sql('{value}', 'BIGINT')} AS DECIMAL(19)) / 1000))"

# Field parsers by column type. Topics encode amounts as numbers and timestamps as strings; row images in CDC
# envelopes encode amounts as strings and timestamps as epoch microseconds.
TOPIC_FORMAT = {
    "long": _INTEGER_PARSER,
    "integer": _INTEGER_PARSER,
    "string": FieldParser("variant", _VARIANT_TO_STRING_SQL),
    "decimal": FieldParser(
        "variant",
        "IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS {type}))",
    ),
    "timestamp_ntz": FieldParser(
        "string",
        f"IF({{value}} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({{value}} AS {{type}}), NULL)",
    ),
}
ROW_IMAGE_FORMAT = TOPIC_FORMAT | {
    "decimal": FieldParser(
        "variant",
        f"IF({_VARIANT_TO_STRING_SQL} RLIKE r'{_DECIMAL_PATTERN}', try_cast({{value}} AS {{type}}), NULL)",
    ),
    "timestamp_ntz": FieldParser(
        "variant", epoch_millis_to_timestamp_sql(_MICROS_TO_MILLIS_SQL)
    ),
}
# Accepts any JSON value: strings are unquoted, and other values are kept as JSON text.
RAW_STRING_FORMAT = {"string": FieldParser("string")}


def to_json_record(columns: Iterable[str]) -> Column:
    """Serialize columns to a JSON object, keeping null fields and truncating timestamps to milliseconds."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def from_json_record(record: Column | str, schema: StructType) -> Column:
    """Parse ``to_json_record`` output into columns for use in ``select``. A malformed record fails the job."""
    # Casting strings to timestamps is faster than parsing them in the JSON parser.
    parse_fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in schema
    ]
    return F.inline(
        F.array(
            F.from_json(record, StructType(parse_fields), {"mode": "FAILFAST"}).cast(
                schema
            )
        )
    )


def decode(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    parsers: Mapping[str, FieldParser] = TOPIC_FORMAT,
    output_col: str = "row",
) -> DataFrame:
    """Parse the untrusted JSON in ``json_col`` into a new struct column ``output_col``, null for invalid records."""
    field_ddls = []
    value_exprs = []
    non_null_flags = []
    for field in schema:
        parser = parsers[field.dataType.typeName()]
        field_ref = f"_fields.{field.name}"
        field_ddls.append(f"{field.name}: {parser.parsed_as}")
        value_exprs.append(
            f"{parser.conversion.format(value=field_ref, type=field.dataType.simpleString())} AS {field.name}"
        )
        is_json_null = (
            f"is_variant_null({field_ref})"
            if parser.parsed_as == "variant"
            else "false"
        )
        non_null_flags.append(f"int({field_ref} IS NOT NULL AND NOT {is_json_null})")
    converted_count = " + ".join(
        f"int(_row.{field.name} IS NOT NULL)" for field in schema
    )

    conversion_exprs = (
        f"struct({', '.join(value_exprs)}) AS _row",
        f"nvl2(_fields, {' + '.join(non_null_flags)}, NULL) AS _filled",
    )
    # The explode ensures these expressions are evaluated once; a plain projection would be inlined into every
    # downstream filter.
    return (
        _parse_json_object(df, json_col, field_ddls)
        .selectExpr(*df.columns, *conversion_exprs)
        .selectExpr(
            *df.columns,
            f"explode(array(IF(_filled = {converted_count}, _row, NULL))) AS {output_col}",
        )
    )


def _parse_json_object(
    df: DataFrame, json_col: str, field_ddls: Iterable[str]
) -> DataFrame:
    """Add a ``_fields`` struct that is null unless ``json_col`` is exactly one well-formed JSON object.

    To detect trailing content, the input is wrapped in an array and followed by a sentinel containing its hash.
    Trailing content either makes the array malformed or displaces the sentinel.
    """
    wrapped_json = F.expr(
        f"""concat('{{"items":[', {json_col}, ',{{"_hash":', xxhash64({json_col}), '}}]}}')"""
    )
    wrapper_schema = (
        f"items array<struct<{', '.join(field_ddls)}, _hash: string>>, error string"
    )
    has_sentinel = f"size(_frame.items) = 2 AND get(_frame.items, 1)._hash = string(xxhash64({json_col}))"
    parsed = df.withColumn(
        "_frame", F.from_json(wrapped_json, wrapper_schema, _STRICT_OPTIONS)
    )
    return parsed.withColumn(
        "_fields",
        F.expr(
            f"IF(_frame.error IS NULL AND {has_sentinel}, get(_frame.items, 0), NULL)"
        ),
    )
