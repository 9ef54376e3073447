"""Tests for rounding, name matching and calendar functions."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide import ChurnRules, Days, Months
from ebbtide.functions.names import contains_any, contains_word, name_key
from ebbtide.functions.rates import percent, percent_half_even
from ebbtide.functions.times import floor_div
from ebbtide.operators.monthly import with_churn_rate, with_rolling_average
from tests.rows import at, make_df, in_order


def make_churn_report(spark, *counts):
    rows = [
        (date(2024, month, 1), active, churned)
        for month, (churned, active) in enumerate(counts, start=1)
    ]
    return with_churn_rate(
        make_df(spark, "cohort_month date, active_start long, churned long", rows)
    )


def test_percentages_round_the_exact_ratio(spark):
    rng = random.Random(0)
    pairs = [(23, 160), (1, 800), (3, 800), (10**12 // 800 - 1, 10**12)]
    pairs += [
        (rng.randrange(5000), rng.choice([160, 800, 4000, rng.randrange(1, 10**6)]))
        for _ in range(2000)
    ]
    rounded_df = make_df(spark, "part long, whole long", pairs).select(
        percent("part", "whole").alias("up"),
        percent_half_even("part", "whole").alias("even"),
    )
    basis_points = [
        Fraction(10_000 * numerator, denominator) for numerator, denominator in pairs
    ]
    expected = [
        (math.floor(value + Fraction(1, 2)), round(value)) for value in basis_points
    ]
    assert [
        (half_up * 100, half_even * 100) for half_up, half_even in in_order(rounded_df)
    ] == expected


def test_rolling_average_of_repeating_decimals_rounds_half_up(spark):
    counts = (1, 3), (1, 3), (20_003, 60_000)
    assert sum(Fraction(*pair) for pair in counts) / 3 == Fraction("0.33335")
    assert in_order(
        with_rolling_average(make_churn_report(spark, *counts)), "churn_rate_3mo_avg"
    )[-1] == (33.34,)


def test_name_matching_is_case_insensitive_for_ascii_only(spark):
    cases = {
        "e2e-TEST-7": (True, True),
        "Contests": (True, False),
        "étesté": (True, True),
        "two\nlines demo": (True, True),
        "T E S T": (False, False),
        "Démo": (False, False),
        "teſt": (False, False),
        "a.b": (True, True),
        "axb": (False, False),
    }
    keywords = ["test", "demo", "a.b"]
    matches_df = make_df(spark, "name string", zip(cases)).select(
        contains_any("name", keywords).alias("anywhere"),
        contains_word("name", keywords).alias("as_word"),
    )
    assert in_order(matches_df) == list(cases.values())


def test_empty_keyword_list_matches_nothing(spark):
    assert (
        make_df(spark, "name string", [("",), ("test",)])
        .filter(contains_any("name", []))
        .isEmpty()
    )


def test_name_key_strips_punctuation_and_one_legal_suffix(spark):
    cases = {
        " ACME,  Inc. ": "acme",
        "Acme & Co. Ltd": "acme co",
        "Inc Acme": "inc acme",
        "Zinc": "zinc",
        "LLC": "",
        "Ärzte_Bund\tGmbH": "Ärzte bund",
        "Acme inc\u2028": "acme inc\u2028",
    }
    assert in_order(
        make_df(spark, "name string", zip(cases)).select(name_key("name"))
    ) == list(zip(cases.values()))


def test_periods_use_utc_regardless_of_session_time_zone(strained):
    timestamps = [
        "1969-12-31T23:59:59.999999",
        "2023-12-31T23:59:59.999999",
        "2024-01-01",
        "2024-03-01T00:30",
    ]
    months = Months(date(2024, 1, 1), 3)
    days = Days(date(2024, 1, 1), 3)
    timestamps_df = make_df(strained, "t timestamp", zip(timestamps))
    period_indexes_df = timestamps_df.select(
        months.slot("t").alias("month"), days.slot("t").alias("day")
    )
    assert in_order(period_indexes_df) == [(-649, -19_724), (-1, -1), (0, 0), (2, 60)]


def test_month_spine_pairs_each_month_with_the_next(spark):
    assert in_order(Months.trailing(at("2024-01-31"), 2).spine(spark)) == [
        (date(2023, 12, 1), date(2024, 1, 1)),
        (date(2024, 1, 1), date(2024, 2, 1)),
    ]


def test_floor_div_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-7, -6, 0, 2**62 + 1]
    quotients_df = make_df(spark, "n long", zip(numbers)).select(
        floor_div(F.col("n"), 3)
    )
    assert in_order(quotients_df) == [(n // 3,) for n in numbers]


@given(
    st.datetimes(datetime(1900, 1, 1), datetime(2900, 1, 1)),
    st.integers(-14, 14),
    st.integers(1, 600),
)
def test_trailing_months_end_with_the_utc_month_of_as_of(
    local_time, offset_hours, length
):
    as_of = local_time.replace(tzinfo=timezone(timedelta(hours=offset_hours)))
    months = Months.trailing(as_of, length)
    assert len(set(months.starts())) == length
    assert months.starts()[-1] <= as_of < months.end


def test_invalid_parameters_raise_value_error():
    with pytest.raises(ValueError, match="time zone"):
        Months.trailing(datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="at least one"):
        Months.trailing(at("2024-01-01"), 0)
    with pytest.raises(ValueError, match="negative"):
        ChurnRules(tolerance=timedelta(seconds=-1))
