"""Tests for the column expressions, using hand-written values. Malformed values are synthetic."""

import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, desc

from insiderlens.functions import dates, numbers, symbols, text
from tests.support.compare import collect_column


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(func, cases):
        arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
        columns = {f"c{i}": values for i, values in enumerate(zip(*arguments))}
        df = spark.createDataFrame(pa.table(columns))
        results = collect_column(df, func(*map(col, columns)))
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_whitespace_matches_unicode_definition():
    # Python also treats four separator control characters as whitespace; Unicode does not.
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_strip_text(check):
    cases = {"\n a b\xa0\u3000": "a b", "\u200ba": "\u200ba", " ": "", None: None}
    check(text.strip_text, cases)


def test_concat_matches_drops_only_leading_empty_strings(check):
    cases = {
        ("", "a", "", "b"): "a\n\nb",
        ("a", "", "", ""): "a\n\n\n",
        ("", "", "", ""): "",
    }
    check(lambda *cols: text.concat_matches(array(*cols)), cases)


def test_split_pick_join_prefixes_every_token(check):
    cases = {"a b c": "-a-c-", " a": "--a-", "": "---"}
    check(lambda value: text.split_pick_join(value, " ", (0, -1, 9), "-"), cases)


def test_split_pick_join_treats_delimiter_as_literal(check):
    check(
        lambda value: text.split_pick_join(value, "(", (1,)), {"A ( B)": "B)", "A": ""}
    )


def test_remove_patterns_applies_steps_sequentially(check):
    cases = {"a&%&b": "ab", "a&b#": "a&b"}
    check(lambda value: text.remove_patterns(value, (" % ", "", "#"), "&{2,}"), cases)


def test_strip_non_ascii(check):
    check(text.strip_non_ascii, {"café": "caf", "a\U0001f600\x7f": "a\x7f", None: None})


def test_to_amount(check):
    cases = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "+.5e1": 5,
        "7.": 7,
    }
    cases |= {
        "1e-999999999": 0,
        "9999999999999999.9999": Decimal("9999999999999999.9999"),
    }
    invalid = [
        "",
        " 1",
        "1\n",
        "1,000",
        "$4",
        "F1",
        "NaN",
        "1e16",
        "1e999999999",
        ".",
        None,
    ]
    check(numbers.to_amount, cases | dict.fromkeys(invalid))


def test_scale_market_cap(check):
    cases = {"300000": 300_000_000, " +7\n": 7000, "-1": -1000}
    check(
        numbers.scale_market_cap,
        cases | dict.fromkeys(["12.5", "", "N/A", "9" * 16, "9" * 30]),
    )


def test_acquisition_ratio_rounds_exact_quotient_half_even(check):
    pairs = [
        (acquired, disposed) for acquired in range(70) for disposed in range(1, 70)
    ]
    pairs += [(160_001, 39_999), (160_003, 39_997), (800_001 * 10**6, 199_999 * 10**6)]
    cases = {(a, d): float(round(Fraction(a, a + d), 5)) for a, d in pairs}
    assert cases[1, 63] == 0.01562
    check(numbers.acquisition_ratio, cases | {(0, 0): 1.0, (3, 0): 1.0})


def test_sum_of_products_distinguishes_sums_beyond_double_precision(spark):
    large = Decimal("9999999999999999.9999")
    tiny = Decimal("0.0001")
    trades = [
        ("less", large, Decimal(5)),
        ("more", large, Decimal(5)),
        ("more", tiny, tiny),
    ]
    df = spark.createDataFrame(
        trades, "name string, shares decimal(20,4), price decimal(20,4)"
    )
    total = numbers.sum_of_products(col("shares"), col("price")).alias("total")
    ranked_df = df.groupBy("name").agg(total).orderBy(desc("total"), "name")
    assert collect_column(ranked_df, "name") == ["more", "less"]


def test_is_quotable(check):
    invalid = ["NONE", "none", "", "A.B", "A,B", "A/B", "X:A", None]
    valid = ["ACM", "acm", " ", "NONE\n", "NONEX"]
    check(
        symbols.is_quotable, dict.fromkeys(invalid, False) | dict.fromkeys(valid, True)
    )


def test_reformat_date(check):
    valid = [
        "2024-01-05",
        "20240105",
        "1/5/2024",
        "january 5, 2024",
        "Jan 05, 2024",
        "5-JAN-2024",
    ]
    invalid = [
        "2024-02-30",
        "2024-1-5",
        "0999-01-05",
        "Sept 5, 2024",
        "2024-01-05 x",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, "05.01.2024") | dict.fromkeys(invalid)
    check(lambda value: dates.reformat_date(value, "dd.MM.yyyy"), cases)


def test_to_iso_date(check):
    invalid = [
        "2024-1-5",
        "2024-01-05 09:00",
        "2024-02-30",
        "0000-01-01",
        "2024-01-05\n",
        "",
    ]
    check(dates.to_iso_date, {"2024-01-05": date(2024, 1, 5)} | dict.fromkeys(invalid))


def test_weekdays_between(check):
    friday = date(2024, 1, 5)
    cases = {
        (friday, friday + timedelta(days)): n for days, n in enumerate([0, 0, 0, 1, 2])
    }
    cases[friday + timedelta(1), friday + timedelta(10)] = 6
    cases[date(1969, 12, 26), date(1970, 1, 2)] = 5
    check(dates.weekdays_between, cases)


def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    before_dst_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 01:59:59.999999' AS moment"
    )
    assert collect_column(before_dst_df, dates.next_full_hour("moment")) == [
        datetime(2024, 3, 10, 2)
    ]
    assert collect_column(before_dst_df, dates.epoch_micros("moment")) == [
        1_710_035_999_999_999
    ]
