import datetime as dt

import pytest
from helpers import legs, rows

from flightdeck.operators import traffic
from flightdeck.sources.tables import read_raw

DAY = dt.date.fromisoformat


@pytest.fixture(scope="module")
def flown(spark):
    return legs(
        spark,
        "1+1+2 7 uk fr 2017-01-31",
        "2 7 UK fr 2017-02-01",
        "- 7 uk fr -",
        "2 8 fr uk 2017-03-05",
        "3 8 fr - 2017-03-05",
        "3 - fr uk 2017-04-05",
    )


def test_flights_table(flown):
    assert rows(traffic.flights_table(flown), "flight_id") == [
        (7, DAY("2017-01-31"), "uk", "fr", 5, 2),
        (8, DAY("2017-03-05"), "fr", "uk", 2, 2),
    ]


def test_passenger_routes(flown):
    assert sorted(rows(traffic.passenger_routes(flown))) == [
        (1, "uk", "fr", 2), (2, "UK", "fr", 1), (2, "fr", "uk", 1), (2, "uk", "fr", 1)
    ]


def test_traffic_report(flown):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in traffic.traffic_report(flown).collect()}
    assert got["all", None, None, None] == (7, 2, 3)
    assert got["month", 1, None, None] == (3, 1, 2)
    assert got["month", None, None, None] == (1, 1, 0)
    assert got["origin+destination", None, "fr", None] == (1, 1, 1)


def test_traffic_report_repeats_no_leg_for_each_level_before_the_shuffle(flown):
    plan = traffic.traffic_report(flown)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Generate explode") == 3
    # Below the step that repeats rows, those of a passenger or flight are already together.
    for key in ("flight_id", "passenger_id"):
        assert f"Exchange hashpartitioning({key}#" in plan


def test_passenger_retention(flown):
    assert sorted(rows(traffic.passenger_retention(flown))) == [
        (DAY("2017-01-01"), 0, 2, 2, 1.0), (DAY("2017-01-01"), 1, 1, 2, 0.5),
        (DAY("2017-01-01"), 2, 1, 2, 0.5), (DAY("2017-03-01"), 0, 1, 1, 1.0),
    ]


def test_one_csv_file_is_read_in_several_parts(spark, tmp_path):
    path = tmp_path / "legs.csv"
    path.write_text("passengerId,flightId\n" + "12345,67890\n" * 600_000)
    df = read_raw(spark, str(path))
    assert df.rdd.getNumPartitions() > 1 and df.count() == 600_000
