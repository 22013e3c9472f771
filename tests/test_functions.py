"""Tests comparing column expressions with Python's results for the same synthetic values."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import text, times
from tallyhouse.functions.json_fields import declared_fields, with_tokens
from tallyhouse.session import session_settings
from tests.awkward_data import INVALID_JSON_OBJECTS, EDGE_CASE_ACTIONS, EDGE_CASE_USERS
from tests.support import create_df

VALUE_COLUMN = "value"


def evaluate(spark, column_fn, data_type, values):
    df = create_df(
        spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in values]
    ).repartition(2)
    result = df.select(VALUE_COLUMN, column_fn(F.col(VALUE_COLUMN))).toArrow()
    return dict(zip(*(column.to_pylist() for column in result.columns)))


def decode(spark, schema, payloads):
    struct_type = StructType.fromDDL(schema)
    df = create_df(spark, "text string", [(payload,) for payload in payloads])
    fields = F.when(
        F.col("tokens").isNotNull(), F.struct(*declared_fields(struct_type))
    )
    decoded_df = with_tokens(df, F.col("text"), struct_type.names).select(
        "text", fields
    )
    return dict(zip(*(column.to_pylist() for column in decoded_df.toArrow().columns)))


def test_words_split_only_on_ascii_whitespace(spark):
    expected = {
        " a\tb\nc\vd\fe\r\nf ": list("abcdef"),
        "no\xa0break wide\u3000space": ["no\xa0break", "wide\u3000space"],
        "next\x85line": ["next\x85line"],
        " ": [],
        "": [],
        None: None,
    }
    assert evaluate(spark, text.words, "string", expected) == expected


def test_lines_split_on_cr_lf_or_crlf(spark):
    expected = {
        "a\r\r\nb\n\n": ["a", "", "b", ""],
        "a\u2028b\vc": ["a\u2028b\vc"],
        "\n": [""],
        "": [],
    }
    assert evaluate(spark, text.lines, "string", expected) == expected


@pytest.mark.parametrize("language", ["en", "tr", "lt"])
def test_lower_case_is_locale_independent(spark, language):
    values = [
        "TITLE Ì Í Ĩ",
        "J\u0301",
        "İSTANBUL",
        "ẞ ÉCOLE",
        "ΟΔΟΣ ΣΤΟ Σ",
        "\U00010570",
        "",
    ]
    java_locale = spark._jvm.java.util.Locale
    default_locale = java_locale.getDefault()
    # Spark builds its ICU tables on first use, so initialize them under the default locale.
    evaluate(spark, text.lower_case, "string", ["Σ"])
    df = create_df(spark, "text string", [(value,) for value in values]).repartition(2)
    lowercase_df = df.select("text", text.lower_case(F.col("text")))
    java_locale.setDefault(java_locale(language))
    try:
        with session_settings(spark, text.LAZY_ICU):
            actual = dict(lowercase_df.collect())
    finally:
        java_locale.setDefault(default_locale)
    assert actual == {value: value.lower() for value in values}


def test_utf8_text_returns_null_for_invalid_bytes(spark):
    expected = {
        "é".encode(): "é",
        b"": "",
        b"\xc3": None,
        b"\xed\xa0\x80": None,
        b"\xc0\x80": None,
    }
    assert evaluate(spark, text.utf8_text, "binary", expected) == expected


def test_timestamp_conversions_are_unaffected_by_dst(spark):
    timestamps = [datetime(2025, 3, 9, hour, 30, 7, 1) for hour in range(8)] + [
        datetime(1969, 1, 1)
    ]

    def apply_conversions(ts_col):
        day_start = times.interval_start(ts_col, times.DAY)
        round_trip = times.from_instant(times.to_instant(ts_col))
        return F.array(
            day_start, round_trip, times.from_epoch_seconds(times.epoch_seconds(ts_col))
        )

    assert evaluate(spark, apply_conversions, "timestamp_ntz", timestamps) == {
        ts: [datetime(ts.year, ts.month, ts.day), ts, ts.replace(microsecond=0)]
        for ts in timestamps
    }


def test_epoch_milliseconds_are_limited_to_four_digit_years(spark):
    epoch = datetime(1970, 1, 1)
    one_ms = timedelta(milliseconds=1)
    min_millis = (datetime.min - epoch) // one_ms
    max_millis = (datetime.max - epoch) // one_ms
    expected = {min_millis - 1: None, max_millis + 1: None, 2**63 - 1: None}
    expected.update(
        {millis: epoch + millis * one_ms for millis in (min_millis, -1, max_millis)}
    )
    assert evaluate(spark, times.from_epoch_millis, "bigint", expected) == expected


def test_json_type_mismatch_nulls_only_affected_field(spark):
    schema = "s string, i int, d decimal(4,2), b boolean, a array<string>"
    well_typed = json.dumps({"s": '~"x', "i": 7, "d": 1.5, "b": True, "a": ["~", '"']})
    expected = {
        well_typed: ['~"x', 7, Decimal("1.5"), True, ["~", '"']],
        '{"s":"old","s":"i","i":1,"b":"true","i":2,"ii":3,"d":4}': [
            "i",
            2,
            Decimal(4),
            None,
            None,
        ],
        '{"s": 7, "i": "7", "d": "1.5", "b": "true", "a": "[]"}': [
            "7",
            None,
            None,
            None,
            None,
        ],
        '{"s": {"k":"v"}, "i": 7.0, "d": 100, "b": 1, "a": {}}': [
            '{"k":"v"}',
            *[None] * 4,
        ],
        '{"s": "old", "s": "new", "S": "other", "i": 2147483648}': ["new", *[None] * 4],
        '{"s":"old","i":1,"s":null,"i":-0}': [None, 0, None, None, None],
    }
    actual = decode(spark, schema, expected)
    assert {
        payload: list(fields.values()) for payload, fields in actual.items()
    } == expected


def test_json_decoding_matches_strict_parser(spark):
    rng = random.Random(0)
    flat_objects = [
        '{"name":"ann","amount":12,"x":null,"ts":-5}',
        '{"name":"a,}:","amount":-10,"":"name"}',
    ]
    valid_payloads = [*EDGE_CASE_ACTIONS, *EDGE_CASE_USERS, *flat_objects * 4] * 150
    malformed_payloads = [
        '{"a": NaN}',
        '{"a": 01}',
        "{},{}",
        "{}]",
        "\ufeff{}",
        '{"a":1,}',
    ]
    payloads = {*INVALID_JSON_OBJECTS, *valid_payloads, *malformed_payloads}
    # Fuzz each valid payload by inserting, replacing or deleting one character.
    for payload in valid_payloads:
        position = rng.randrange(len(payload) + 1)
        noise = rng.choice([*'{}[]",:\\ \n0-.e~', ""])
        payloads.add(
            payload[:position] + noise + payload[position + rng.randrange(2) :]
        )

    def parse_strict(payload):
        try:
            value = json.loads(payload, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    for payload, fields in decode(
        spark, "name string, amount bigint", payloads
    ).items():
        document = parse_strict(payload)
        assert (fields is None) == (document is None), payload
        if document is not None:
            name = document.get("name")
            amount = document.get("amount")
            is_bigint = type(amount) is int and -(2**63) <= amount < 2**63
            assert fields["amount"] == (amount if is_bigint else None), payload
            assert fields["name"] == name or json.loads(fields["name"]) == name, payload


def test_json_numbers_preserve_original_text(spark):
    numbers = [
        "41.50",
        "1e2",
        "-0",
        "1e999",
        "12345678901234567890.5",
        '[1.10,{"#":"#2","a":-0}]',
    ]
    expected = {
        f'{{"a 1": "2\\"3", "s": {number}}}': {"s": number} for number in numbers
    }
    assert decode(spark, "s string", [*expected, "{1: 2}"]) == {
        **expected,
        "{1: 2}": None,
    }
