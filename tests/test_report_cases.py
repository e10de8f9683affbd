"""Worked examples of the five standard reports, and edge cases of their semantics."""

import datetime as dt

from helpers import legs, passengers, rows

from flightdeck.operators import activity, companions

D = dt.date.fromisoformat


def test_legs_per_month(spark):
    df = legs(spark, "4+5+6 70 no dk 2019-07-03", "4 71 dk no 2019-07-30", "5 72 no se 2019-11-11")
    assert rows(activity.legs_per_month(df), "month") == [(7, 4), (11, 1)]


def test_frequent_flyers_tie_goes_to_the_smaller_id(spark):
    df = legs(spark, "8+2+1 70 no dk 2019-07-03", "8+2+1 71 dk no 2019-07-09", "8 72 no se 2019-08-01")
    got = rows(activity.frequent_flyers(df, passengers(spark), 2))
    assert got == [(1, 2, "Ada", "Berg")]


def test_pair_on_the_threshold_is_left_out(spark):
    df = legs(spark, "4+7+9 90 pt es 2019-03-01", "9+4 91 es pt 2019-03-05", "7+4 92 pt ie 2019-03-09",
              "4+9 93 ie pt 2019-04-02")
    assert rows(companions.flights_together(df, 2)) == [(4, 9, 3)]


def test_pairs_in_range_ignore_flights_outside(spark):
    df = legs(spark, "4+9 90 pt es 2019-02-28", "9+4 91 es pt 2019-03-05", "7+4+9 92 pt ie 2019-03-09",
              "4+7 93 ie pt 2019-04-02")
    got = rows(companions.flights_together_in_range(df, 1, "2019-03-01", "2019-03-31"))
    assert got == [(4, 9, 2, D("2019-03-05"), D("2019-03-09"))]


def test_legs_not_flights_and_years_merge(spark):
    df = legs(spark, "1+1+2 1 de pl 2020-03-01", "1 2 pl de 2021-03-01")
    assert rows(activity.legs_per_month(df)) == [(3, 4)]


def test_null_flight_and_null_date_buckets(spark):
    df = legs(spark, "1 - de pl 2020-03-01", "1 2 pl de -")
    assert rows(activity.legs_per_month(df), "month") == [(None, 1), (3, 0)]


def test_unknown_passenger_uses_a_place(spark):
    df = legs(spark, "1+2+9 1 de pl 2020-03-01", "9 2 pl de 2020-03-02")
    assert rows(activity.frequent_flyers(df, passengers(spark), 2)) == [(1, 1, "Ada", "Berg")]


def test_null_passenger_uses_no_place(spark):
    df = legs(spark, "-+-+2 1 de pl 2020-03-01")
    assert rows(activity.frequent_flyers(df, passengers(spark), 1)) == [(2, 1, "Bo", "Lind")]


def test_repeated_passenger_rows_multiply(spark):
    df = legs(spark, "1 1 de pl 2020-03-01")
    people = passengers(spark, [(1, "Ada", "Berg"), (1, "Ada", "Holm"), (None, "X", "Y")])
    got = rows(activity.frequent_flyers(df, people, 5), "last_name")
    assert got == [(1, 1, "Ada", "Berg"), (1, 1, "Ada", "Holm")]


def test_strict_threshold_smaller_id_first(spark):
    df = legs(spark, "3+2+1 1 de pl 2020-03-01", "2+1 2 pl de 2020-03-02")
    assert rows(companions.flights_together(df, 1)) == [(1, 2, 2)]


def test_duplicates_once_null_flight_ignored(spark):
    df = legs(spark, "1+1+2 1 de pl 2020-03-01", "1+2 - pl de 2020-03-02")
    assert rows(companions.flights_together(df, 0)) == [(1, 2, 1)]


def test_range_bounds_inclusive(spark):
    df = legs(
        spark,
        "1+2 1 de pl 2020-03-01",
        "1+2 2 pl de 2020-03-02",
        "1+2 3 de pl 2020-03-03",
        "1+2 4 pl de 2020-03-04",
    )
    got = rows(companions.flights_together_in_range(df, 1, "2020-03-02", "2020-03-03"))
    assert got == [(1, 2, 2, D("2020-03-02"), D("2020-03-03"))]


def test_flight_day_is_its_minimum(spark):
    df = legs(spark, "1 1 de pl 2020-03-05", "2 1 de pl 2020-03-02")
    got = rows(companions.flights_together_in_range(df, 0, "2020-03-01", "2020-03-31"))
    assert got == [(1, 2, 1, D("2020-03-02"), D("2020-03-02"))]


def test_frequent_flyers_per_month_ranks(spark):
    df = legs(spark, "1+2 1 de pl 2020-03-01", "2 2 pl de 2020-03-02", "3 3 pl de 2021-03-02")
    got = rows(activity.frequent_flyers_per_month(df, 2), "month", "rank")
    assert got == [(3, 1, 2, 2), (3, 2, 1, 1)]


def test_pairs_per_month_split_a_flight(spark):
    df = legs(spark, "1+2 1 de pl 2017-01-31", "1+2 1 de pl 2017-02-01", "1+2 2 de pl 2016-02-01")
    got = rows(companions.flights_together_per_month(df, 0, 2017), "month")
    assert got == [
        (1, 1, 2, 1, D("2017-01-31"), D("2017-01-31")),
        (2, 1, 2, 1, D("2017-02-01"), D("2017-02-01")),
    ]
