"""Tests comparing column expressions with expected values computed in plain Python."""

import hashlib
import sys
from calendar import monthrange
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from coverbook.functions.dates import (
    parse_export_timestamp,
    parse_year_month,
    local_date,
    utc_date,
)
from coverbook.functions.money import prorate_daily
from coverbook.functions.text import (
    WHITE_SPACE,
    normalize_lower,
    surrogate_key,
    title_case,
)
from coverbook.settings import BERLIN, calendar_end
from tests.compare import collect_rows
from tests.tables import create_dataframe


def assert_expression_results(spark, expression, expected: dict, input_type="string"):
    input_df = create_dataframe(
        spark, f"value {input_type}", [(value,) for value in expected]
    )
    assert (
        dict(
            zip(
                expected,
                (result for result, in collect_rows(input_df.select(expression))),
            )
        )
        == expected
    )


def test_whitespace_matches_unicode_definition():
    python_only_whitespace = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - python_only_whitespace


def test_normalize_lower_only_lowercases_and_trims(spark):
    expected = {
        f"{WHITE_SPACE}A b{WHITE_SPACE}": "a b",
        "ÜBER": "über",
        "usual": "usual",
        " ": "",
        None: None,
    }
    assert_expression_results(spark, normalize_lower("value", "usual"), expected)


def test_title_case_capitalizes_after_punctuation(spark):
    expected = {
        "a_b-c.d/e f": "A_B-C.D/E F",
        "o'hara`s=x": "O'hara`s=x",
        "über\xa0äther": "Über\xa0Äther",
        "1st  (kg)\nx": "1st  (Kg)\nX",
        "": "",
        None: None,
    }
    assert_expression_results(spark, title_case("value"), expected)


def test_surrogate_keys_are_63_bits_of_md5(spark):
    keys = ["", "acme", "übersee", *(f"partner {i}" for i in range(20))]
    expected = {
        key: int(hashlib.md5(key.encode()).hexdigest()[:16], 16) % 2**63 for key in keys
    }
    assert_expression_results(spark, surrogate_key("value"), {**expected, None: None})


def test_parse_export_timestamp_uses_strict_month_first_format(spark):
    valid_cases = {
        "1/2/2025 3:04": datetime(2025, 1, 2, 3, 4),
        "\t01/02/2025 03:04\xa0": datetime(2025, 1, 2, 3, 4),
        "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "10/10/1582 0:00": datetime(1582, 10, 10),
    }
    out_of_range = [
        "2/29/2025 0:00",
        "13/1/2025 0:00",
        "1/1/2025 24:00",
        "1/1/2025 0:60",
        "1/1/0000 0:00",
    ]
    malformed = [
        "1/1/25 0:00",
        "1/1/2025 0:0",
        "1/1/2025 0:00:00",
        "1/1/2025",
        "2025-01-01 00:00",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parse_export_timestamp("value"),
        {**valid_cases, **dict.fromkeys(out_of_range + malformed)},
    )


def test_date_conversion_uses_requested_time_zone(spark):
    berlin_dates = {
        "2025-06-30T21:59": date(2025, 6, 30),
        "2025-06-30T22:00": date(2025, 7, 1),
        "2025-12-31T22:59": date(2025, 12, 31),
        "2025-12-31T23:00": date(2026, 1, 1),
        "1969-12-31T23:59:59.5": date(1970, 1, 1),
    }
    assert_expression_results(
        spark, local_date("value", BERLIN), berlin_dates, "timestamp"
    )
    assert_expression_results(
        spark,
        utc_date("value"),
        {ts: date.fromisoformat(ts[:10]) for ts in berlin_dates},
        "timestamp",
    )


def test_parse_year_month_requires_exact_format(spark):
    invalid_inputs = [
        "2025-13",
        "2025-6",
        " 2025-06",
        "2025-06\n",
        "2025-06-01",
        "Jun-25",
        None,
    ]
    assert_expression_results(
        spark,
        parse_year_month("value"),
        {"2025-06": date(2025, 6, 1), **dict.fromkeys(invalid_inputs)},
    )


def test_prorate_daily_rounds_half_up_for_any_amount_and_month(spark):
    amounts = [
        Decimal(text)
        for text in ("0.01", "0.19", "49.04", "100.00", "9999999999999999.99")
    ]
    days = [date(2025, 2, 3), date(2024, 2, 29), date(2025, 4, 30), date(2025, 1, 1)]
    df = create_dataframe(
        spark,
        "amount decimal(18,2), day date",
        [(amount, day) for amount in amounts for day in days],
    )
    for amount, day, daily_amount in collect_rows(
        df.withColumn("share", prorate_daily(col("amount"), "day"))
    ):
        assert daily_amount == (amount / monthrange(day.year, day.month)[1]).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )


def test_calendar_end_clamps_leap_day_to_february_28():
    assert calendar_end(date(2024, 2, 29)) == date(2034, 2, 28)
