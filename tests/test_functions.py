"""Tests for column expressions, covering edge cases that vary by SQL dialect or time zone."""

import hashlib
import operator
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money, parsing, text
from tallyhouse.functions.audit import build_run_context
from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tests.shops import parse_utc


@pytest.fixture
def mapped(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def evaluate(column_fn, data_type, values):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        results = df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()
        return dict(zip(values, results, strict=True))

    return evaluate


def test_whitespace_chars_match_unicode_definition():
    python_only_separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()}
    assert set(text.WHITESPACE_CHARS) == python_whitespace - python_only_separators


def test_cleaned_trims_lowercases_and_converts_empty_to_null(mapped):
    expected = {
        "Plain": "plain",
        " Two  Words\t\r\n": "two  words",
        "\N{EM SPACE}ÅSA\N{NO-BREAK SPACE}": "åsa",
        "~tilde~ ": "~tilde~",
        "ЗОЯ": "зоя",
        text.WHITESPACE_CHARS: None,
        "": None,
        None: None,
    }
    assert mapped(text.cleaned, "STRING", expected) == expected


def test_normalized_preserves_empty_strings(mapped):
    assert mapped(text.normalized, "STRING", [" ", None]) == {" ": "", None: None}


def test_utc_date_truncates_timestamps_in_utc(mapped):
    expected = {
        parse_utc("2024-02-29T23:59:59.999999"): date(2024, 2, 29),
        parse_utc("2024-03-01T00:00"): date(2024, 3, 1),
        parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
        None: None,
    }
    assert mapped(dates.utc_date, "TIMESTAMP", expected) == expected


def test_elapsed_hours_truncates_toward_zero_across_dst_change(mapped):
    start = F.lit(parse_utc("2024-03-10T00:59"))
    expected = {
        parse_utc("2024-03-10T01:01"): 0,
        parse_utc("2024-03-09T23:00"): -1,
        parse_utc("2024-03-11T00:59"): 24,
    }
    assert (
        mapped(lambda end: dates.elapsed_hours(start, end), "TIMESTAMP", expected)
        == expected
    )


def test_calendar_months_between_counts_month_boundaries(mapped):
    start = F.lit(date(2024, 1, 31))
    expected = {
        date(2024, 2, 1): 1,
        date(2024, 1, 1): 0,
        date(2023, 12, 31): -1,
        None: None,
    }
    assert (
        mapped(lambda end: dates.calendar_months_between(start, end), "DATE", expected)
        == expected
    )


def test_decimal_sums_avoid_floating_point_error(spark):
    amounts_df = create_local_dataframe(
        spark, [(0.1,), (0.2,), (1e15,), (None,), (-1e15,)], "amount DOUBLE"
    )
    assert (
        money.cast_decimals_to_double(
            amounts_df.agg(*money.decimal_sums_or_zero("amount"))
        ).first()[0]
        == 0.3
    )


def test_safe_divide_returns_null_for_zero_or_null_divisor(mapped):
    expected = {4: 0.25, 0: None, None: None}
    assert (
        mapped(lambda divisor: money.safe_divide(F.lit(1), divisor), "BIGINT", expected)
        == expected
    )


def test_round_for_display_rounds_half_to_even(mapped):
    expected = {0.25: 0.2, 0.75: 0.8, 6.04: 6.0}
    assert (
        mapped(lambda value: money.round_for_display(value, 1), "DOUBLE", expected)
        == expected
    )


def test_bucketize_uses_first_matching_threshold(mapped):
    thresholds = {"child": 13, "teen": 20}
    expected = {12: "child", 13: "teen", 20: "adult", None: "adult"}
    assert (
        mapped(
            lambda age: bucketize(age, operator.lt, thresholds, "adult"),
            "INT",
            expected,
        )
        == expected
    )


def test_surrogate_key_distinguishes_null_from_empty_string(mapped):
    keys = mapped(
        lambda column: surrogate_key(column, F.lit(7)), "STRING", ["a", "", None]
    )
    assert keys["a"] == hashlib.md5(b"a-7").hexdigest()
    assert len(set(keys.values())) == 3


def test_iso_time_parses_valid_timestamps_and_returns_null_otherwise(mapped):
    noon = parse_utc("2025-02-10T12:00")
    expected = {
        "2025-02-10T12:00:00Z": noon,
        "2025-02-10T12:00:00": noon,
        "2025-02-10 12:00": noon,
        "2025-02-10T12Z": noon,
        "2025-02-10T17:30:00+05:30": noon,
        "20250210T040000-0800": noon,
        "2025-02-10T14:00+02": noon,
        "2025-02-10T12:00:00,25": parse_utc("2025-02-10T12:00:00.25"),
        "2025-02-10T12:00:00.123456789Z": parse_utc("2025-02-10T12:00:00.123456"),
        "2025-02-10": parse_utc("2025-02-10"),
    }
    invalid = [
        "2025",
        "2025-2-1",
        "2025-02-30",
        "2025-02-10T25:00",
        "12:00",
        "now",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert mapped(parsing.iso_time, "STRING", expected) == expected


def test_finite_number_parses_finite_values_and_returns_null_otherwise(mapped):
    expected = {" 2.5 ": 2.5, "-1e3": -1000.0, ".5": 0.5}
    expected |= dict.fromkeys(["NaN", "-inf", "1e999", "5d", "0x1p3", "slow", "", None])
    assert mapped(parsing.finite_number, "STRING", expected) == expected


def test_run_context_contains_run_id_target_and_project(spark):
    context = (
        spark.range(1)
        .select(build_run_context(Settings(run_id="r1"), "dev", "shop"))
        .first()[0]
    )
    assert (context.run_id, context.target_name, context.project_id) == (
        "r1",
        "dev",
        "shop",
    )


def test_settings_reject_timezone_naive_run_time():
    with pytest.raises(ValueError, match="time zone"):
        Settings(run_time=parse_utc("2025-01-01").replace(tzinfo=None))
