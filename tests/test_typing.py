"""Tests for parsing strings and JSON payloads into typed records. All inputs, including corrupt ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted, parse_utc
from tillhouse.audits.bronze import schema_drift
from tillhouse.entities import ORDERS, PRODUCTS
from tillhouse.functions.casts import parse_as
from tillhouse.functions.payloads import to_payload
from tillhouse.functions.times import utc_date, utc_hour, utc_month
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.records import normalize_strings, unpack, with_partition_date

VALID_VALUES = {
    "string": {
        " a  b ": "a  b",
        "\t": "\t",
        "\u00a0x": "\u00a0x",
        "e\u0301": "e\u0301",
    },
    "int": {"2": 2, " +07 ": 7, "-1": -1, "2147483647": 2147483647, "0" * 30 + "5": 5},
    "boolean": {"true": True, " FALSE ": False, "True": True},
    "decimal(12,2)": {
        "9.9": Decimal("9.90"),
        " +3 ": Decimal("3.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.004": Decimal("0.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
    },
    "timestamp": {
        "2025-05-01": parse_utc("2025-05-01"),
        " 2025-05-01 10:15:00 ": parse_utc("2025-05-01T10:15"),
        "2025-05-01T10:15:00.5Z": parse_utc("2025-05-01T10:15:00.5"),
        "2025-05-01T23:15:00.123456-03:00": parse_utc("2025-05-02T02:15:00.123456"),
        "2024-02-29T00:00:00+05:30": parse_utc("2024-02-28T18:30"),
        "1500-01-01": parse_utc("1500-01-01"),
        "9999-12-31T23:59:59": parse_utc("9999-12-31T23:59:59"),
    },
}

INVALID_VALUES = {
    "string": [],
    "int": ["2.0", "1e3", "2147483648", "\t2", "2\n", "\u0662", "- 1", "+"],
    "boolean": ["y", "1", "t", "true\n"],
    "decimal(12,2)": [
        "12,50",
        "R$ 9.90",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "9999999999.995",
        "1" * 60,
    ],
    "timestamp": [
        "2025",
        "03/05/2025 10:15",
        "2025-04-31T10:15:00",
        "2025-02-29",
        "2025-5-1",
        "2025-05-01T10:15",
        "2025-05-01T24:00:00",
        "2025-05-01T23:59:60",
        "2025-05-01T10:15:00.1234567",
        "2025-05-01Z",
        "2025-05-01t10:15:00",
        "2025-05-01T10:15:00 UTC",
        "now",
    ],
}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", VALID_VALUES)
def test_parse_as_accepts_only_supported_formats(spark, setting, sql_type, ansi, zone):
    setting("spark.sql.session.timeZone", zone)
    setting("spark.sql.ansi.enabled", ansi)
    expected = VALID_VALUES[sql_type] | dict.fromkeys(
        [None, "", "   ", *INVALID_VALUES[sql_type]]
    )
    raw_df = literal_frame(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_sorted(raw_df.withColumn("value", parse_as("text", sql_type))))
        == expected
    )


def test_timestamps_truncate_in_utc_including_before_epoch(spark):
    timestamps_df = literal_frame(
        spark,
        [(parse_utc("2025-04-30T23:59:59.9"),), (parse_utc("1969-12-31T23:59:59.5"),)],
        "ts timestamp",
    )
    assert collect_sorted(
        timestamps_df.select(utc_date("ts"), utc_month("ts"), utc_hour("ts"))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 1), parse_utc("1969-12-31T23:00")),
        (date(2025, 4, 30), date(2025, 4, 1), parse_utc("2025-04-30T23:00")),
    ]


def test_normalize_strings_counts_changes_and_is_idempotent(spark):
    raw_df = literal_frame(
        spark,
        [(" a ", "", 1), ("\t", None, 2), ("  ", "b", 3)],
        "x string, y string, n int",
    )
    normalized_df = normalize_strings(raw_df, count_as="changed")
    assert collect_sorted(normalized_df, "n", "x", "y", "changed") == [
        (1, "a", None, 2),
        (2, "\t", None, 0),
        (3, None, "b", 1),
    ]
    assert (
        collect_sorted(normalize_strings(normalized_df, count_as="changed"), "changed")
        == [(0,)] * 3
    )


def make_bronze_df(spark, entity_name, payloads):
    rows = [(payload, entity_name, date(2025, 5, 2)) for payload in payloads]
    return literal_frame(
        spark, rows, "payload string, entity string, ingestion_date date"
    )


def test_to_payload_preserves_special_characters(spark):
    values = [
        ' a,"b" ',
        "back\\slash/",
        "line\r\nbreak\t",
        "\U0001f600 e\u0301 \u2028",
        "\x01",
    ]
    raw_df = literal_frame(
        spark, [(value, "", None) for value in values], "a string, b string, c string"
    )
    expected = [
        (json.dumps({"a": value}, ensure_ascii=False, separators=(",", ":")),)
        for value in values
    ]
    assert collect_sorted(
        raw_df.select(to_payload({name: raw_df[name] for name in "abc"}))
    ) == sorted(expected)
    assert set(
        collect_sorted(raw_df.select(to_payload({name: raw_df[name] for name in "bc"})))
    ) == {("{}",)}


def test_quoted_and_unquoted_values_parse_identically(spark):
    payloads = [
        '{"order_id":"7","customer_id":" c1 ","quantity":"2","unit_price":"12345678.90","order_ts":"2026-01-01"}',
        '{ "unit_price" : 12345678.90 , "order_ts":"2026-01-01", "quantity":2, "customer_id":"c1", "order_id":7 }',
    ]
    orders_df = with_partition_date(
        unpack(make_bronze_df(spark, "orders", payloads), ORDERS), ORDERS
    )
    expected = ("7", "c1", 2, Decimal("12345678.90"), date(2026, 1, 1))
    assert (
        collect_sorted(
            orders_df, "order_id", "customer_id", "quantity", "unit_price", "order_date"
        )
        == [expected] * 2
    )
    products_df = unpack(
        make_bronze_df(
            spark, "products", ['{"is_active":true}', '{"is_active":"True"}']
        ),
        PRODUCTS,
    )
    assert collect_sorted(products_df, "is_active") == [(True,)] * 2


def test_each_field_is_parsed_from_its_raw_json_text(spark):
    expected = {
        "{}": (None, None, None),
        '{"order_id":null,"quantity":2.0,"unit_price":1}': (
            None,
            None,
            Decimal("1.00"),
        ),
        '{"order_id":1.50,"unit_price":1e2}': ("1.50", None, None),
        '{"unit_price":0.0049999999999999999999}': (None, None, Decimal("0.00")),
        '{"order_id":"a","order_id":"b","Quantity":3}': ("b", None, None),
        '{"order_id":true,"extra":{"quantity":5}}': ("true", None, None),
        '{"order_id":[1,"x"],"quantity":{"n":1}}': ('[1,"x"]', None, None),
        '{"order_id":{"quantity":1.50},"quantity":4}': ('{"quantity":1.50}', 4, None),
        '{"order_id":"say \\"quantity\\":1.5,","quantity":-0}': (
            'say "quantity":1.5,',
            0,
            None,
        ),
        '{"order_id":"a\ufdd012","quantity":1}': ("a\ufdd012", 1, None),
        '{"order_id":[12345678.90,[1e2,"\ufdd01"],{"":-0.0}]}': (
            '[12345678.90,[1e2,"\ufdd01"],{"":-0.0}]',
            None,
            None,
        ),
        '{"order_\\u0069d":"a"}': ("a", None, None),
    }
    orders_df = unpack(make_bronze_df(spark, "orders", expected), ORDERS)
    actual = collect_sorted(
        orders_df.filter("NOT malformed"),
        "payload",
        "order_id",
        "quantity",
        "unit_price",
    )
    assert {payload: tuple(values) for payload, *values in actual} == expected


MALFORMED_PAYLOADS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"order_id":"a"}]',
    '{"order_id":"a"',
    '{"order_id":"a",}',
    '{"order_id":"a"} trailing',
    '{"order_id":"a"}{"order_id":"b"}',
    '{"order_id":"a"},{"order_id":"b"}',
    '{"order_id":"a"}]',
    '{"order_id":"a"},{"order_id":"b"}]',
    "{'order_id':'a'}",
    '{"order_id":"a","quantity":01}',
    '{"order_id":"a","unit_price":NaN}',
    '{"order_id":"a","extra":[1,}',
    '{"order_id":"a",1:2}',
]


def test_malformed_payloads_are_flagged_and_kept_with_null_fields(spark):
    bronze_df = make_bronze_df(spark, "orders", MALFORMED_PAYLOADS)
    assert collect_sorted(
        unpack(bronze_df, ORDERS), "payload", "malformed", "order_id"
    ) == [(payload, True, None) for payload in sorted(MALFORMED_PAYLOADS)]
    assert collect_sorted(schema_drift(bronze_df)) == []


def test_entity_filter_is_case_sensitive(spark):
    assert unpack(make_bronze_df(spark, "Orders", ["{}"]), ORDERS).isEmpty()


def test_schema_drift_distinguishes_all_six_json_types(spark):
    payload = '{"quantity":"2","unit_price":-1e400,"a":false,"b":null,"c":{"d":1},"\\u0065":[],"":0}'
    drift_df = schema_drift(
        make_bronze_df(spark, "orders", [payload]).union(
            make_bronze_df(spark, "gifts", ['{"quantity":1}'])
        )
    )
    assert collect_sorted(
        drift_df, "entity", "member_name", "json_type", "declared"
    ) == [
        ("gifts", "quantity", "number", False),
        ("orders", "", "number", False),
        ("orders", "a", "boolean", False),
        ("orders", "b", "null", False),
        ("orders", "c", "object", False),
        ("orders", "e", "array", False),
        ("orders", "quantity", "string", True),
        ("orders", "unit_price", "number", True),
    ]
