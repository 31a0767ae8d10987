"""Tests for column expressions. The malformed strings and payloads are synthetic."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.functions import text
from cartilha.functions.arithmetic import (
    round_half_up,
    weighted_mean,
    weighted_sum_of_squares,
)
from cartilha.functions.clock import truncate_to_hour, seconds_between
from cartilha.functions.networks import covering_codes, decode_network
from cartilha.functions.payloads import with_parsed_json
from cartilha.operators.reshape import create_literal_df

PARSER_CASES = {
    text.read_integer: {
        "1": 1,
        "+01": 1,
        "\t-7\xa0": -7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1.0", "12.7", "0x1F", "1e2", "١", "", None]
        ),
    },
    text.read_number: {
        "743": 743.0,
        "7.43e2": 743.0,
        " 743.\n": 743.0,
        "-.5": -0.5,
        **dict.fromkeys(
            ["743,5", "NaN", "inf", "1e999", "1d", "0x1p3", "7 43", ".", "", None]
        ),
    },
    text.read_flag: {
        "1": True,
        " +1": True,
        "0": False,
        "2": False,
        "1.0": None,
        "sim": None,
    },
    text.read_time: {
        "2024-10-06T02:30:00": datetime(2024, 10, 6, 2, 30),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2025-02-29T10:00:00", "2024-10-06T24:00:00", "2024-10-06T10:00:60"]
        ),
        **dict.fromkeys(
            ["2024-10-06 10:00:00", "2024-10-06T10:00:00Z", "2024-10-06T10:00:00\n"]
        ),
    },
    text.standard_code: {"\t ac\xa0": "AC", "Pará": "PARÁ", "a c": "A C", None: None},
    text.is_blank: {"": True, " \t\xa0\x85\N{IDEOGRAPHIC SPACE}": True, " 0": False},
    decode_network: {
        " Federal\xa0": "1",
        "estadual": "2",
        "MUNICIPAL": "3",
        "Privada\n": "4",
        **{value: value for value in [" Pública ", "municipal 2", "5", "", None]},
    },
    covering_codes: {
        "1": ["1", "0", "6"],
        "3": ["3", "0", "5", "6"],
        "4": ["4", "0"],
        "5": None,
    },
}

PAYLOADS = {
    ' {"b": "x", "a": 1}\n': ("1", "x"),
    '{"a": null}': (None, None),
    '{"a": true, "b": [1, 2]}': ("true", "[1, 2]"),
    '{"a": 735.80, "b" : 7.43e2}': ("735.80", "7.43e2"),
    '{"a": -0, "b": 0.00001}': ("-0", "0.00001"),
    '{"a": 12345678.5, "b": 0.12345678901234567890}': (
        "12345678.5",
        "0.12345678901234567890",
    ),
    '{"a": 123456789012345678901234567890}': ("123456789012345678901234567890", None),
    json.dumps({"a": ': 1.50, "b": 2.50}', "b": " pátio\t"}): (
        ': 1.50, "b": 2.50}',
        " pátio\t",
    ),
    '{"c": {"a": 1}}': (None, None),
    '{"a":{"a":3}, "b": 1.50}': ('{"a":3}', "1.50"),
    '{"a": [735.80, 7.43e2,1e999] , "b": {}}': ("[735.80, 7.43e2,1e999]", "{}"),
    r' {"\u0061": 735.80, "b": "\ud83d\ude00\n", "c": []} ': ("735.80", "😀\n"),
    f'{{"a": 1, "c": {"[" * 50_000}{"]" * 50_000}}}': ("1", None),
    f'{{"a": {"9" * 5000}, "b": null}}': ("9" * 5000, None),
    **dict.fromkeys(['{"a": [1,]}', '{"a": [1}', '{"a": ["b": 1]}', '{"a": [], 1}']),
    r'{"a": "\x"}': None,
    **dict.fromkeys(
        ["", " ", "null", "7", '"a"', "teste", "[]", '[{"a": 1}]', '{"a": 1']
    ),
    **dict.fromkeys(
        ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}]}']
    ),
    **dict.fromkeys(["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1.}', '{"a": 1,}']),
    **dict.fromkeys(['{"a": 1, "c": {"d": }}', '{"a": 1, "c": "\t"}', '{"a": 01.50}']),
}


def make_text_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "raw string")


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parses_raw_strings(spark, read):
    expected = PARSER_CASES[read]
    assert (
        dict(make_text_df(spark, expected).select("raw", read("raw")).collect())
        == expected
    )


def test_parses_only_valid_json_objects_and_preserves_value_text(spark):
    rows = with_parsed_json(
        make_text_df(spark, PAYLOADS), "raw", ["a", "b"], "members"
    ).collect()
    assert {raw: fields and (fields.a, fields.b) for raw, fields in rows} == PAYLOADS


def test_json_parsing_preserves_numeric_literals(spark):
    rng = np.random.default_rng(3)
    numbers = [
        f"{10 ** rng.uniform(-5, 9):.{rng.integers(0, 11)}f}" for _ in range(5000)
    ]
    payloads_df = make_text_df(spark, [f'{{"a": {number}}}' for number in numbers])
    parsed_df = with_parsed_json(payloads_df, "raw", ["a"], "members").select(
        "members.a"
    )
    assert [number for (number,) in parsed_df.collect()] == numbers


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        0.125: 0.13,
        -0.125: -0.13,
        56.004999999999995: 56.01,
        3.7649999996: 3.76,
    }
    numbers_df = create_literal_df(
        spark, [(number,) for number in expected], "number double"
    )
    assert (
        dict(numbers_df.select("number", round_half_up(F.col("number"))).collect())
        == expected
    )


def test_weighted_moments_are_numerically_stable_with_large_offset(spark):
    values = np.array([1.0, 2.0, 4.0, 8.0])
    weights = np.array([0.5, 3.0, 1.0, 2.5])
    df = create_literal_df(
        spark, zip(values + 1e8, weights, strict=True), "x double, w double"
    )
    x, w = F.col("x"), F.col("w")
    mean, sum_of_squares = df.agg(
        weighted_mean(x, w), weighted_sum_of_squares(x, w)
    ).first()
    expected_mean = np.average(values, weights=weights)
    assert mean - 1e8 == pytest.approx(expected_mean)
    assert sum_of_squares == pytest.approx(weights @ (values - expected_mean) ** 2)


def test_timestamp_functions_ignore_daylight_saving_time(spark):
    before_dst, in_dst_gap = (
        F.expr(f"TIMESTAMP_NTZ '2024-10-06 {time}'") for time in ("01:30", "02:30")
    )
    row = (
        spark.range(1)
        .select(seconds_between(before_dst, in_dst_gap), truncate_to_hour(in_dst_gap))
        .first()
    )
    assert tuple(row) == (3600, datetime(2024, 10, 6, 2))
