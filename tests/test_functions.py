"""Unit tests for column expressions, using hand-picked values."""

from datetime import date, datetime, timedelta
from math import comb

import pytest
from pyspark.sql import functions as F

from coverline.functions import betting, dates, naming, parsing, probability
from coverline.functions.columns import finite
from tests.building import NAN, make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, sql_type, *values):
        df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
        return df.select(column_fn(F.col("x"))).toArrow()[0].to_pylist()

    return evaluate


def test_season_starts_in_september(apply):
    days = (
        date(2023, 8, 31),
        date(2023, 9, 1),
        date(1999, 12, 1),
        date(2009, 2, 28),
        None,
    )
    seasons = ["2022-23", "2023-24", "1999-00", "2008-09", None]
    assert apply(dates.season_of, "date", *days) == seasons


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(apply):
    timestamps = datetime(2023, 3, 12, 2, 30, 0, 1), datetime(
        1969, 12, 31, 23, 59, 59, 999_999
    )
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(dates.epoch_micros, "timestamp_ntz", *timestamps) == micros
    assert apply(dates.hour_start, "timestamp_ntz", timestamps[0]) == [
        datetime(2023, 3, 12, 2)
    ]


def test_fixed_utc_offset_differs_from_eastern_time_during_dst(apply):
    utc = datetime(2023, 4, 2, 4, 30)
    assert apply(dates.utc_to_book_time, "timestamp_ntz", utc) == [
        datetime(2023, 4, 1, 23, 30)
    ]
    assert apply(dates.utc_to_zone, "timestamp_ntz", utc) == [
        datetime(2023, 4, 2, 0, 30)
    ]


def test_numeric_parsing_accepts_only_finite_decimal_strings(apply):
    valid = {"+150": 150, "-12500": -12500, "-5.5": -5.5, ".5": 0.5, "1.0E-4": 0.0001}
    invalid = [
        "EVEN",
        "NaN",
        "Infinity",
        "−110",
        "1d",
        "0x10",
        "1e999",
        "31:20",
        " 1",
        "1\n",
        "",
    ]
    parsed = apply(
        lambda _: F.expr(parsing.parse_sql("x", "double")), "string", *valid, *invalid
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_timestamps_are_parsed_without_time_zone_conversion(apply):
    inputs = "2023-01-05T00:30:00.1234567Z", "2023-02-30T00:00:00Z", "2023", "TBD"
    expected = [datetime(2023, 1, 5, 0, 30, 0, 123456), None, None, None]
    assert apply(parsing.parse_wall_clock, "string", *inputs) == expected


def test_lossy_int_casts_and_non_finite_values_become_null(apply):
    assert apply(parsing.exact_int, "double", -12500, 110.5, 3e9) == [
        -12500,
        None,
        None,
    ]
    assert apply(finite, "double", 1.5, NAN, float("-inf"), None) == [
        1.5,
        None,
        None,
        None,
    ]


def test_camel_case_is_consistent_for_values_and_column_names(spark, apply):
    names = {
        "GAME_ID": "gameId",
        "FG3M": "fg3M",
        "WL": "wl",
        "a--b_c": "aBC",
        "ÉL_ÑU 2x": "élÑu2X",
    }
    df = spark.range(1).select(*(F.lit(0).alias(name) for name in names))
    assert naming.camel_case_columns(df).columns == list(names.values())
    assert apply(naming.camel_case, "string", *names, "_-") == [*names.values(), None]


def test_camel_case_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="distinct"):
        naming.camel_case_columns(spark.sql("SELECT 1 AS A_B, 2 AS `a-b`"))


def test_american_odds_conversion_and_validation(apply):
    assert apply(betting.payout, "double", 150, -200) == [1.5, 0.5]
    assert apply(betting.implied_probability, "double", 300, -300) == [0.25, 0.75]
    assert apply(betting.usable_price, "double", -100, 99, NAN) == [-100, None, None]


def test_hypergeometric_cdf_matches_exact_fractions(spark):
    cases = [
        (k, n, successes, 30)
        for k in (0, 3, 9)
        for n in (1, 9, 29)
        for successes in (0, 12, 30)
    ]
    cases += [(k, 2000, 2000, 4000) for k in (5, 980, 1995)]
    actual_df = make_df(spark, "k long, n long, marked long, total long", cases).select(
        probability.hypergeometric_cdf("k", "n", "marked", "total")
    )
    expected = [
        sum(comb(m, i) * comb(total - m, n - i) for i in range(min(k, n) + 1))
        / comb(total, n)
        for k, n, m, total in cases
    ]
    assert [row[0] for row in actual_df.collect()] == pytest.approx(expected, rel=1e-11)
