"""The malformed JSON in this file is synthetic test data."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderstrata.functions.json_records import (
    ROW_IMAGE_FORMAT,
    TOPIC_FORMAT,
    decode,
    from_json_record,
    to_json_record,
)
from orderstrata.plans.envelopes import route_envelopes
from orderstrata.schemas import schema

RECORD_SCHEMA = schema("order_id quantity city total_amount order_time")


def decoded(spark, payloads, json_format=TOPIC_FORMAT) -> dict:
    """Map each JSON payload to its non-null decoded fields, or to None if it cannot be decoded."""
    df = decode(
        spark.createDataFrame([(payload,) for payload in payloads], "text string"),
        "text",
        RECORD_SCHEMA,
        json_format,
    )
    return {
        payload: (
            None
            if row is None
            else {
                name: value for name, value in row.asDict().items() if value is not None
            }
        )
        for payload, row in df.collect()
    }


def test_decode_parses_valid_records(spark):
    cases = {
        "{}": {},
        ' {\n"city" : null, "order_id": null, "total_amount": null, "order_time": null} ': {},
        '{"CITY": 5, "other": {"city": [1]}}': {},
        '{"error": "a field like any other", "items": 1, "_hash": "x"}': {},
        '{"city": "\\u5317\\u4eac \\ud83d\\ude00"}': {"city": "北京 😀"},
        '{"city": ""}': {"city": ""},
        '{"city": "null"}': {"city": "null"},
        '{"order_id": 9223372036854775807, "quantity": -2147483648}': {
            "order_id": 2**63 - 1,
            "quantity": -(2**31),
        },
        '{"total_amount": 1.2E+3}': {"total_amount": Decimal("1200.00")},
        '{"total_amount": 1.005}': {"total_amount": Decimal("1.01")},
        '{"total_amount": -99999999.994}': {"total_amount": Decimal("-99999999.99")},
        '{"order_time": "2024-02-29 23:59:59.5"}': {
            "order_time": datetime(2024, 2, 29, 23, 59, 59, 500_000)
        },
    }
    assert decoded(spark, cases) == cases


def test_decode_returns_null_for_invalid_records(spark):
    not_single_object = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{},{}",
        "{} {}",
        "{}]",
        '{}],"x":[1',
        '{"city": "a"',
    ]
    nonstandard_json = [
        "{'city': 'a'}",
        '{"city": "a",}',
        '{"quantity": 01}',
        '{"other": NaN}',
        '{"city": "a\nb"}',
    ]
    invalid_values = {
        "order_id": ['"1"', '""', "1.5", "true", "9223372036854775808"],
        "quantity": ["2147483648"],
        "city": ["5", "false", "[]", "{}"],
        "total_amount": ['"1.50"', "true", "[1]", "99999999.995", "1e999"],
        "order_time": [
            "1704067200",
            '"2024-01-01"',
            '"2024-01-01T00:00:00"',
            '"2023-02-29 00:00:00"',
            '"2024-01-01 24:00:00"',
            '"2024-01-01 00:00:00.1234"',
            '"2024-01-01 00:00:00\\n"',
        ],
    }
    type_mismatches = [
        f'{{"{name}": {value}}}'
        for name, values in invalid_values.items()
        for value in values
    ]
    payloads = not_single_object + nonstandard_json + type_mismatches
    assert decoded(spark, payloads) == dict.fromkeys(payloads)


def test_row_image_format_uses_decimal_strings_and_epoch_micros(spark):
    cases = {
        '{"total_amount": "-12.505"}': {"total_amount": Decimal("-12.51")},
        '{"order_time": 1704067200000999}': {"order_time": datetime(2024, 1, 1)},
        '{"order_time": -1}': {
            "order_time": datetime(1969, 12, 31, 23, 59, 59, 999_000)
        },
        '{"total_amount": 12.5}': None,
        '{"total_amount": " 12.5"}': None,
        '{"order_time": "2024-01-01 00:00:00"}': None,
        '{"order_time": -9223372036854775808}': None,
    }
    assert decoded(spark, cases, ROW_IMAGE_FORMAT) == cases


def test_topics_and_envelopes_parse_integers_and_unknown_fields_consistently(spark):
    quantities = {
        "2": 2,
        "2.0": 2,
        "1.2E+3": 1200,
        "-0.0": 0,
        "20e-1": 2,
        "2.5": None,
        "1e-30": None,
        "3e9": None,
    }
    unknown_fields = '"x":1,"x":{"y":1,"y":2}'
    cases = {
        f'{{"order_id":1,{unknown_fields},"quantity":{text}}}': value
        for text, value in quantities.items()
    }
    assert {
        text: row and row["quantity"] for text, row in decoded(spark, cases).items()
    } == cases

    bodies = [
        f'{{"source":{{"table":"orders"}},"op":"c","ts_ms":1.0E3,"after":{text}}}'
        for text in cases
    ]
    routed = (
        route_envelopes(
            spark.createDataFrame(enumerate(bodies), "seq long, body string")
        )
        .orderBy("seq")
        .collect()
    )
    assert [
        row.orders_after.quantity if row.route == "orders" else None for row in routed
    ] == list(cases.values())
    assert routed[0].change_time == datetime(1970, 1, 1, 0, 0, 1)


def test_envelope_is_routed_before_row_images_are_validated(spark):
    expected_routes = {
        '{"source":{"table":"coupons"},"op":"c","after":{"x":1,"x":2}}': "skipped",
        '{"source":{"table":"users","x":1,"x":2},"op":"c","before":7,"after":{"user_id":1}}': "users",
        '{"source":{"table":"users"},"op":"c","ts_ms":{"x":1,"x":2},"after":{"user_id":1}}': "users",
        '{"source":{"table":"users"},"op":"c","after":"{\\"user_id\\":1}"}': "rejected",
        '{"source":{"table":"users"},"op":"c","after":[{"user_id":1}]}': "rejected",
        '{"source":"{\\"table\\":\\"users\\"}","op":"c","after":{"user_id":1}}': "skipped",
    }
    routed_df = route_envelopes(
        spark.createDataFrame(enumerate(expected_routes), "seq long, body string")
    ).orderBy("seq")
    assert [row.route for row in routed_df.collect()] == list(expected_routes.values())


def test_records_serialize_explicit_nulls_and_round_trip(spark):
    row = (1, None, ' "a"\n', Decimal("7.00"), datetime(2024, 3, 10, 2, 30))
    records_df = spark.createDataFrame([row], RECORD_SCHEMA).select(
        to_json_record(RECORD_SCHEMA.fieldNames()).alias("record")
    )
    assert records_df.first().record == (
        '{"order_id":1,"quantity":null,"city":" \\"a\\"\\n","total_amount":7.00,"order_time":"2024-03-10 02:30:00.000"}'
    )
    assert records_df.select(from_json_record("record", RECORD_SCHEMA)).collect() == [
        row
    ]
    assert decode(records_df, "record", RECORD_SCHEMA).first().row == row


def test_malformed_internal_log_record_raises(spark):
    records_df = spark.createDataFrame([('{"order_id":',)], "record string")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        records_df.select(from_json_record("record", RECORD_SCHEMA)).collect()
