import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewarden.functions import clock, numbers, text
from tablewarden.functions.columns import row_fingerprint
from tablewarden.operators.cleanse import (
    cleanse,
    null_words_to_null,
    trim_strings,
    zero_dates_to_null,
)
from tablewarden.sources.tables import small_table
from tests.support import collect_rows


def evaluate(spark, function, values, data_type="string"):
    df = small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*text.WHITESPACE, "NuLl", "nan", "0000", "x", "é", "\0"]),
            max_size=4,
        )
    )
)
def test_cleansing_follows_its_rules_and_is_idempotent(spark, pieces):
    values = ["".join(piece) for piece in pieces]
    expected = [
        (
            (
                None
                if value.strip().lower() in ("null", "nan", "00000000")
                else value.strip()
            ),
        )
        for value in values
    ]
    cleansed_df = cleanse(
        small_table(spark, [(value,) for value in values], "value string")
    )
    assert collect_rows(cleansed_df) == collect_rows(cleanse(cleansed_df)) == expected


def test_each_cleansing_step_applies_only_its_own_rule(table):
    df = table(
        [(" None ", "NaN", "0000-00-00", 0)],
        "`a.b` string, `c ``d` string, e string, f int",
    )
    assert collect_rows(trim_strings(df)) == [("None", "NaN", "0000-00-00", 0)]
    assert collect_rows(null_words_to_null(df)) == [(" None ", None, "0000-00-00", 0)]
    assert collect_rows(zero_dates_to_null(df)) == [(" None ", "NaN", None, 0)]
    assert cleanse(df).columns == df.columns


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            text.parse_count,
            {
                "007": 7,
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                " 7": None,
                "7\n": None,
                "-1": None,
            },
        ),
        (
            text.parse_key,
            {
                "7": 7,
                "\t12.7 ": 12,
                "12.": None,
                ".5": None,
                "x": None,
                "": None,
                None: None,
            },
        ),
        (
            text.parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2026-02-29": None,
                "0000-01-01": None,
                "2026-1-5": None,
            },
        ),
    ],
)
def test_parsing_is_strict(spark, parse, cases):
    assert evaluate(spark, parse, cases) == list(cases.values())


def test_ratios_round_half_up_exactly_at_any_magnitude(table):
    dividends = [
        0,
        1,
        124,
        125,
        2**20 // 8,
        2**20 // 8 - 1,
        2**63 // 200,
        2**63 - 1,
        2**64,
    ]
    pairs = [
        (n, d)
        for n in dividends
        for d in (1, 3, 1000, 2**20, 2**63 - 1, 2**64 * 200, 2**64 * 200 + 1)
    ]
    df = table(
        [*pairs, (1, 0), (None, 1), (1, None)], "n decimal(38,0), d decimal(38,0)"
    )
    actual = collect_rows(df.select(numbers.rounded_ratio(col("n"), col("d"), 24, 2)))
    expected = [
        (Decimal(floor(Fraction(100 * n, d) + Fraction(1, 2))) / 100,) for n, d in pairs
    ]
    assert actual == expected + [(None,)] * 3


def test_doubles_format_with_fewest_digits_and_no_exponent(spark):
    samples = 10 ** np.random.default_rng(0).uniform(-20, 16, 2000)
    values = [
        0.0,
        1.0,
        100.0,
        -2.5,
        0.0005,
        1e7,
        1 / 3,
        0.1 + 0.2,
        2e23,
        2.82879384806159e17,
        5e-324,
        -1e300,
        *samples,
    ]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    assert evaluate(spark, numbers.plain_number, [*values, None], "double") == [
        *expected,
        None,
    ]


def test_large_doubles_round_trip_with_fewest_significant_digits(spark):
    samples = 10 ** np.random.default_rng(1).uniform(16, 30, 6000)
    values = [6.197042841472105e18, *samples, *2.0 ** np.arange(-1074, 1024)]
    formatted = evaluate(spark, numbers.plain_number, values, "double")
    assert (
        formatted[0] == "6197042841472105000" and list(map(float, formatted)) == values
    )
    shortest = map(np.format_float_positional, values)
    assert [len(text.replace(".", "").strip("0")) for text in formatted] == [
        len(text.replace(".", "").strip("0")) for text in shortest
    ]


def test_floats_format_at_single_precision(spark):
    actual = evaluate(
        spark,
        lambda value: numbers.plain_number(value, "float"),
        [0.1, 1e-5, 3e10],
        "float",
    )
    assert actual == ["0.1", "0.00001", "30000000000"]


def test_timestamp_arithmetic_handles_dst_gaps_and_pre_epoch_values(spark):
    in_dst_gap = datetime(2026, 3, 8, 2, 39, 59, 999999)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    timestamps = [in_dst_gap, before_epoch]
    period_starts = evaluate(
        spark,
        lambda ts: clock.period_start(ts, timedelta(minutes=10)),
        timestamps,
        "timestamp_ntz",
    )
    assert period_starts == [
        datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 50),
    ]
    round_trip = evaluate(
        spark,
        lambda ts: clock.to_utc_timestamp_ntz(clock.to_utc_instant(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert round_trip == timestamps


def test_row_fingerprints_agree_with_distinct(table):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = table(
        [(*pair, number) for pair in string_pairs for number in (0.0, -0.0, None)],
        "a string, b string, c double",
    )
    assert (
        df.select(row_fingerprint(df)).distinct().count() == df.distinct().count() == 14
    )
