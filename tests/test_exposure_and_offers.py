"""Outbreak tracing, destination offers, history merges and extra passenger columns."""

import datetime as dt
import random

from helpers import legs, passengers, rows
from pyspark.sql import functions as F

from flightdeck.operators import activity, exposure
from flightdeck.plans import tables
from flightdeck.sources.tables import LEGS_SCHEMA, typed_passengers

D = dt.date.fromisoformat


def test_chain_needs_a_later_day_and_a_shared_passenger(spark):
    df = legs(
        spark,
        "1+2 10 fr de 2019-01-01",
        "2+3 11 de pl 2019-01-01",  # the same day: no link
        "2+4 12 de pl 2019-01-02",
        "4+5 13 pl cz 2019-01-03",
        "5+99 14 cz at 2019-01-04",
        "99+6 15 at hu 2019-01-05",  # only the shared account links it
        "7 16 fr it -",
    )
    got = rows(exposure.exposed_passengers(df, "fr", [99]), "passenger_id")
    first, second, third, fourth = (D(f"2019-01-0{day}") for day in (1, 2, 3, 4))
    assert got == [(1, first, 1), (2, first, 1), (4, second, 2), (5, third, 3), (99, fourth, 4)]
    assert rows(exposure.exposed_passengers(df.where("origin <> 'fr'"), "fr")) == []


def brute_exposure(data, country, shared):
    flights = {}
    for passenger, flight, origin, _, day in data:
        if passenger is not None and flight is not None:
            known = flights.setdefault(flight, [set(), None, False])
            known[0].add(passenger)
            known[1] = min(filter(None, (known[1], day)), default=None)
            known[2] |= origin == country
    flights = {f: v for f, v in flights.items() if v[1]}
    degree = {f: 1 for f, v in flights.items() if v[2]}
    queue = list(degree)
    for f in queue:
        for g, (people, day, _) in flights.items():
            if g not in degree and day > flights[f][1] and people & flights[f][0] - shared:
                degree[g] = degree[f] + 1
                queue.append(g)
    found = {}
    for f, n in degree.items():
        for passenger in flights[f][0]:
            day, least = found.get(passenger, (flights[f][1], n))
            found[passenger] = (min(day, flights[f][1]), min(least, n))
    return sorted((p, *v) for p, v in found.items())


def test_exposure_against_brute_force(spark):
    rng = random.Random(5)
    data = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(70)]), rng.choice(["fr", *"abcdefghijklmnopqrstuvwxyz"]),
         "x", rng.choice([None, *(D("2019-01-01") + dt.timedelta(n) for n in range(30))]))
        for _ in range(170)
    ]
    got = exposure.exposed_passengers(spark.createDataFrame(data, LEGS_SCHEMA), "fr", [0])
    want = brute_exposure(data, "fr", {0})
    assert rows(got, "passenger_id") == want and max(row[2] for row in want) > 2


def test_merge_adds_only_missing_legs_once(spark, tmp_path):
    path = str(tmp_path / "history")
    tables.write_history(legs(spark, "1+1 1 no dk 2019-01-01", "2 - no - -"), path)
    early, late = dt.datetime(2019, 2, 1), dt.datetime(2019, 2, 2)
    arrivals = legs(spark, "1 1 no dk 2019-01-01", "2 - no - -", "1+1 1 no se 2019-01-01", "- - - - -").withColumn(
        "received_at", F.when(F.col("destination") == "se", F.lit(late)).cast("timestamp_ntz")
    )
    again = arrivals.where("destination = 'se'").withColumn("received_at", F.lit(early).cast("timestamp_ntz"))
    for _ in range(2):
        merged = tables.merge_arrivals(arrivals.unionByName(again), path)
        assert merged.count() == 5
        assert sorted(map(str, rows(merged.where("added").select("passenger_id", "destination", "received_at")))) == sorted(
            map(str, [(1, "se", early), (None, None, None)])
        )


def test_extra_passenger_columns_reach_the_report(spark):
    raw = spark.createDataFrame(
        [(" 1", "Ada", "Berg", 7), ("1", "Ada", None, None)],
        "passengerId string, firstName string, lastName string, homeBase int",
    )
    df = activity.frequent_flyers(
        legs(spark, "1+2 1 no dk 2019-01-01"), typed_passengers(raw, keep_extra=True), keep_extra=True
    )
    assert df.columns == ["passenger_id", "num_flights", "first_name", "last_name", "homeBase"]
    assert sorted(map(tuple, df.collect()), key=str) == [(1, 1, "Ada", "Berg", 7), (1, 1, "Ada", None, None)]
