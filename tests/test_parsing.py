"""Tests for parsing numbers and timestamps. The malformed strings are synthetic."""

import math
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError
from patronage.functions.numeric import bucket_index
from patronage.functions.parsing import (
    parse_decimal,
    parse_utc_time,
    parse_whole_number,
)
from patronage.functions.utc import utc_date, utc_month, utc_quarter, whole_days_between
from tests.builders import make_df, utc


def parse_texts(spark, parse, texts):
    table = (
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", parse(F.col("text")))
        .toArrow()
    )
    return dict(zip(*(column.to_pylist() for column in table.columns), strict=True))


def test_parse_decimal_accepts_only_valid_numbers(spark):
    valid = {
        "7": 7.0,
        "7.": 7.0,
        ".85": 0.85,
        "+3": 3.0,
        "-4.75": -4.75,
        " 12 ": 12.0,
        "1e2": 100.0,
        "2.5E-1": 0.25,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "+",
        "1d",
        "4f",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1e",
        "1,200",
        "0x1A",
        "0x1p3",
    ]
    unsupported_whitespace_and_digits = ["1\n", "\t1", "1 ", "1 2", "٣"]
    expected = valid | dict.fromkeys([*invalid, *unsupported_whitespace_and_digits])
    assert parse_texts(spark, parse_decimal, expected) == expected


def test_parse_decimal_matches_grammar_for_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("9.+-e d", repeat=length)
    ]
    numbers = {
        text: float(text)
        for text in texts
        if grammar.fullmatch(text) and math.isfinite(float(text))
    }
    assert parse_texts(spark, parse_decimal, texts) == dict.fromkeys(texts) | numbers


def test_parse_whole_number_preserves_precision(spark):
    valid = {
        "17": 17,
        "17.0": 17,
        "17.": 17,
        "-3.00": -3,
        " 5 ": 5,
        "9007199254740993.0": 9007199254740993,
    }
    expected = valid | dict.fromkeys([None, "", "17.5", "walk-in", "9" * 20])
    assert parse_texts(spark, parse_whole_number, expected) == expected


def test_parse_utc_time_accepts_only_valid_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": utc(2024, 2, 29, 23, 59, 59),
        " 2024-09-29 02:30:00 ": utc(2024, 9, 29, 2, 30),
        "1/2/2024 3:04": utc(2024, 1, 2, 3, 4),
        " 01/02/2024 03:04": utc(2024, 1, 2, 3, 4),
    }
    invalid_dates = [
        "2023-02-29 10:15:00",
        "6/31/2024 14:20",
        "31/12/2023 9:05",
        "0000-01-01 00:00:00",
    ]
    invalid_times = [
        "2024-01-01 24:00:00",
        "1/1/2024 24:00",
        "2024-01-01 10:60:00",
        "2024-01-01 23:59:60",
    ]
    unsupported_formats = [
        None,
        "",
        "2024",
        "2024-01-01",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "1/2/24 3:04",
    ]
    trailing_chars = [
        "1/2/2024 3:04:05",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00Z",
        "2024-01-01 10:00:00\n",
    ]
    expected = valid | dict.fromkeys(
        [*invalid_dates, *invalid_times, *unsupported_formats, *trailing_chars]
    )
    assert parse_texts(spark, parse_utc_time, expected) == expected


def test_parse_utc_time_uses_first_format_that_parses(spark):
    formats = [
        "M/d/yyyy",
        "d/M/yyyy",
        "yyyy-MM-dd'T'HH:mm:ss.SSS",
        "dd.MM.yyyy",
        "yyyyMMdd",
    ]
    valid = {
        "1/5/2024": utc(2024, 1, 5),
        "13/5/2024": utc(2024, 5, 13),
        "2024-01-05T10:00:00.25": utc(2024, 1, 5, 10, 0, 0, 250_000),
        " 05.01.2024": utc(2024, 1, 5),
        "20240105": utc(2024, 1, 5),
    }
    expected = valid | dict.fromkeys(
        ["13/13/2024", "001/5/2024", "05x01x2024", "2024-01-05t10:00:00.0"]
    )
    assert (
        parse_texts(spark, lambda text: parse_utc_time(text, formats), expected)
        == expected
    )


@pytest.mark.parametrize("formats", [[], ["yy-MM-dd"], ["HH:mm"], ["yyyy-MM-ddTHH"]])
def test_rejects_invalid_date_formats(spark, formats):
    with pytest.raises(InvalidSettingsError):
        parse_utc_time(F.lit(""), formats)


def test_whole_days_between_counts_complete_24_hour_periods(spark):
    start = utc(2024, 4, 5, 23)
    ends = [utc(2024, 4, 7, 1), utc(2024, 4, 7, 22, 59, 59), utc(2024, 4, 7, 23)]
    df = make_df(spark, [(start, end) for end in ends], "a timestamp, b timestamp")
    assert [row[0] for row in df.select(whole_days_between("a", "b")).collect()] == [
        1,
        1,
        2,
    ]


def test_calendar_periods_use_utc_before_and_after_epoch(spark):
    df = make_df(
        spark, [(utc(2024, 3, 31, 23, 59),), (utc(1969, 12, 31, 23),)], "t timestamp"
    )
    assert df.select(utc_date("t"), utc_month("t"), utc_quarter("t")).collect() == [
        (date(2024, 3, 31), date(2024, 3, 1), date(2024, 1, 1)),
        (date(1969, 12, 31), date(1969, 12, 1), date(1969, 10, 1)),
    ]


def test_value_on_bucket_boundary_falls_in_upper_bucket(spark):
    df = make_df(
        spark, [(value,) for value in (None, 0.5, 1.0, 2.0, 2.5, 9.0)], "x double"
    )
    bucketed_df = df.select(bucket_index(F.col("x"), [1.0, 2.0, 2.0, 3.0]))
    assert [row[0] for row in bucketed_df.collect()] == [0, 0, 1, 3, 3, 4]
