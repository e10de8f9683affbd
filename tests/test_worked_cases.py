"""Small tables with their results worked out by hand."""

import datetime as dt

import pytest
from helpers import legs, passengers, rows

from flightdeck.operators import activity, companions, quality

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def flown(spark):
    return legs(
        spark,
        "1+2+3 10 no dk 2018-12-31",  # a Monday
        "1+1 11 dk uk 2019-01-07",  # a Monday, one leg twice
        "2 11 dk se 2019-01-08",  # another day and route of the same flight
        "1+2 12 se fi 2020-01-31",  # a Friday
        "9 - fi se 2020-01-31",
        "- 13 fi se -",
    )


def test_period_counts(flown):
    assert rows(activity.legs_per_year(flown), "year") == [(None, 1), (2018, 3), (2019, 3), (2020, 2)]
    assert rows(activity.legs_per_day_of_month(flown), "day") == [(None, 1), (7, 2), (8, 1), (31, 5)]
    assert rows(activity.legs_per_year_month(flown), "year_month") == [
        (None, 1), (D("2018-12-01"), 3), (D("2019-01-01"), 3), (D("2020-01-01"), 2)
    ]
    assert rows(activity.legs_per_weekday(flown), "weekday") == [(None, 1), (1, 5), (2, 1), (5, 2)]


def test_distinct_flights_per_month(flown):
    want = [(None, 1), (1, 2), (12, 1)]
    assert rows(activity.distinct_flights_per_month(flown), "month") == want
    assert rows(activity.distinct_flights_per_month(flown, relative_error=0.01), "month") == want


def test_flyers_in_range_and_unknown_passengers(spark, flown):
    people = passengers(spark)
    got = rows(activity.frequent_flyers_in_range(flown, people, "2019-01-01", "2019-01-08"), "passenger_id")
    assert got == [(1, 2, "Ada", "Berg"), (2, 1, "Bo", "Lind")]
    assert rows(activity.unknown_passengers(flown, people), "passenger_id") == [(3, 1), (9, 1)]


def test_named_pairs_and_co_travellers(spark, flown):
    pairs = companions.flights_together(flown, 0)
    assert rows(companions.with_pair_names(pairs, passengers(spark))) == [
        (1, 2, 3, "Ada", "Berg", "Bo", "Lind")
    ]
    assert rows(companions.co_traveller_counts(flown), "passenger_id") == [(1, 2, 3), (2, 2, 3), (3, 2, 1)]


def test_duplicates_and_conflicts(spark, flown):
    assert rows(quality.duplicate_legs(flown)) == [(1, 11, 2, 1)]
    people = passengers(spark, [(1, "Ada", "Berg"), (1, "Ada", None), (1, "Ada", "Berg"), (2, "Bo", "Lind")])
    assert rows(quality.duplicate_passenger_ids(people)) == [(1, 3, 2)]
    assert rows(quality.flight_date_conflicts(flown)) == [(11, 2, 2, 3, D("2019-01-07"), D("2019-01-08"))]


def test_legs_profile(spark):
    raw = spark.createDataFrame(
        [("1", "7", "no", "dk", "2019-01-07"), (" 1", "x7", "no", "", "2019-13-07"), (None, "7", "no", "dk", "2019")],
        "passengerId string, flightId string, `from` string, `to` string, `date` string",
    )
    assert rows(quality.legs_profile(raw), "column") == [
        ("date", 3, 0, 1, 3), ("flightId", 3, 0, 1, 2), ("from", 3, 0, 0, 1),
        ("passengerId", 3, 1, 0, 2), ("to", 3, 1, 0, 1),
    ]
