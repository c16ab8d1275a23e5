"""Tests for the SQL expression helpers."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.expressions import (
    all_of,
    decode,
    first_matching_label,
    literal,
    one_of,
    within,
)
from tallyhouse.functions.grains import build_time_grains
from tests.building import make_df


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: tuple(spark.range(1).selectExpr(*expressions).first())


def timestamp_literal(timestamp: str) -> str:
    return literal(datetime.fromisoformat(timestamp))


def test_literals_round_trip(evaluate):
    values = (
        "it's",
        "back\\slash",
        "${env:HOME}",
        "'); DROP TABLE x --",
        "line\nbreak 😀",
        "",
        None,
        True,
        -7,
        1e-6,
        Decimal("-0.275"),
        date(2019, 4, 15),
        datetime(2019, 3, 10, 2, 30, 0, 1),
    )
    assert evaluate(*map(literal, values)) == values


def test_timezone_aware_datetime_is_converted_to_utc(evaluate):
    timestamp = datetime(2019, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(literal(timestamp)) == (datetime(2018, 12, 31, 22),)


def test_literal_rejects_unsupported_types():
    with pytest.raises(TypeError):
        literal(["a"])


def test_empty_lists_and_open_bounds(evaluate):
    assert evaluate(
        one_of("1", []), all_of([]), within("NULL"), decode("1", {}, "x")
    ) == (False, True, True, "x")


def test_first_matching_label_uses_first_true_condition(evaluate):
    assert evaluate(
        first_matching_label(
            {"unknown": "boolean(NULL)", "big": "5 > 3", "positive": "5 > 0"}
        )
    ) == ("big",)


def test_clamp_preserves_nulls_and_ratio_returns_null_for_zero_denominator(evaluate):
    assert evaluate(
        *(numbers.clamp(value, 5, 100) for value in ("int(NULL)", "4", "7", "101"))
    ) == (None, 5, 7, 100)
    assert evaluate(numbers.ratio("1", "0"), numbers.ratio("1.00", "3.00")) == (
        None,
        1 / 3,
    )


def test_offsetting_amounts_convert_to_exactly_zero(spark):
    df = make_df(
        spark,
        "amount decimal(18,2), currency string",
        [("0.1", "CAD"), ("0.2", "CAD"), ("-0.3", "CAD")],
    )
    assert (
        df.selectExpr(
            numbers.converted_total("amount", "currency", {"CAD": 1.3})
        ).first()[0]
        == 0
    )


def test_currencies_without_exchange_rate_are_not_converted(spark):
    df = make_df(
        spark,
        "amount decimal(18,2), currency string",
        [(13, "CAD"), (5, "EUR"), (2, None)],
    )
    assert (
        df.selectExpr(
            numbers.converted_total("amount", "currency", {"CAD": 1.3})
        ).first()[0]
        == 17
    )
    with pytest.raises(ValueError, match="positive"):
        numbers.converted_total("amount", "currency", {"CAD": 0})


def test_case_is_ignored_for_ascii_letters_only(evaluate):
    spellings = ("sPoRtS", "ſports", "SPORTS\n", "sport.")
    assert evaluate(*(text.is_word(literal(word), "SPORTS") for word in spellings)) == (
        True,
        False,
        False,
        False,
    )
    assert evaluate(text.ascii_lower("'ÉCOLE A'")) == ("École a",)


def test_extracts_identifier_suffixes(evaluate):
    assert evaluate(text.last_digits("'9900001234'"), text.last_digits("'012'")) == (
        "1234",
        "12",
    )
    assert evaluate(text.after_dash("'1-2-3'"), text.after_dash("'123'")) == (
        "2-3",
        "123",
    )


def test_local_date_handles_daylight_saving_time(evaluate):
    def local_date_expr(timestamp: str, time_zone: str | None) -> str:
        return dates.local_date(
            timestamp_literal(timestamp), literal(time_zone), ["America/New_York"]
        )

    assert evaluate(
        local_date_expr("2019-03-10 04:59:59", "America/New_York"),
        local_date_expr("2019-03-11 03:59:59.999999", "America/New_York"),
        local_date_expr("2019-03-11 04:00:00", "America/New_York"),
        local_date_expr("2019-03-10 23:00:00", "Asia/Tokyo"),
        local_date_expr("2019-03-10 02:30:00", None),
    ) == tuple(date(2019, 3, day) for day in (9, 10, 11, 10, 10))


def test_minute_and_month_differences_count_boundaries_crossed(evaluate):
    assert evaluate(
        dates.minutes_between(
            timestamp_literal("2019-03-10 01:59:59"),
            timestamp_literal("2019-03-10 02:30:01"),
        ),
        dates.minutes_between(
            timestamp_literal("2019-01-01 00:01:00"),
            timestamp_literal("2019-01-01 00:00:59"),
        ),
        dates.months_between(
            timestamp_literal("2018-12-31 23:59:59"),
            timestamp_literal("2019-01-01 00:00:00"),
        ),
    ) == (31, -1, 1)


def test_timestamp_labels_for_all_time_grains(evaluate):
    grains = build_time_grains(timestamp_literal("2019-01-03 09:47:10"))
    assert dict(zip(grains, evaluate(*(grain.label for grain in grains.values())))) == {
        "minute": "2019-01-03 09:47",
        "minute15": "2019-01-03 09:45",
        "hour": "2019-01-03 09",
        "time_of_day": "09:47",
        "hour_of_day": "9",
        "date": "2019-01-03",
        "week": "2018-12-31",
        "month": "2019-01",
        "quarter": "2019-Q1",
        "year": "2019",
        "day_of_week": "Thursday",
        "day_of_month": "3",
        "day_of_year": "3",
        "week_of_year": "1",
        "month_of_year": "1",
        "month_name": "January",
        "quarter_of_year": "1",
        "fiscal_month_of_year": "12",
        "fiscal_quarter_of_year": "4",
        "fiscal_quarter": "2018-Q4",
        "fiscal_year": "2018",
    }
