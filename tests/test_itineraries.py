"""Stays and earlier legs, against a walk through each passenger's flights."""

import datetime as dt
import random
from collections import defaultdict

from helpers import legs, rows

from flightdeck.operators import itineraries, seasons
from flightdeck.sources.tables import LEGS_SCHEMA

D = dt.date.fromisoformat
FIRST = D("2019-01-01")


def random_legs(seed, count, passengers=6, days=60):
    rnd = random.Random(seed)
    # Passenger 0 is a shared account with a third of all legs.
    return [
        (
            rnd.choice([0, 0, 0, None, *range(1, passengers)]),
            rnd.choice([None, *range(300)]),
            rnd.choice([None, "fr", "de", "é", "z"]),
            rnd.choice([None, "fr", "de", "é", "z"]),
            rnd.choice([None, *[FIRST + dt.timedelta(n) for n in range(days)]]),
        )
        for _ in range(count)
    ]


def test_last_earlier_leg_equals_a_search(spark):
    history, deliveries = random_legs(1, 400), random_legs(2, 150)
    least = (D("0001-01-01"), -1, "", "")
    key = lambda leg: tuple(v if v is not None else low for v, low in zip((leg[4], *leg[1:4]), least))
    want = []
    for leg in deliveries:
        earlier = [h for h in history if None not in (leg[0], leg[4], h[4]) and h[0] == leg[0] and h[4] < leg[4]]
        last = max(earlier, key=key) if earlier else (None,) * 5
        connects = None if last[3] is None or leg[2] is None else last[3] == leg[2]
        want.append((*leg, last[1], last[3], last[4], (leg[4] - last[4]).days if earlier else None, connects))
    tables = [spark.createDataFrame(data, LEGS_SCHEMA) for data in (deliveries, history)]
    assert sorted(map(str, rows(itineraries.last_earlier_legs(*tables)))) == sorted(map(str, want))


def test_peaks_equal_a_count_of_every_day(spark):
    known = {(p, f): (p, f, o, d, day) for p, f, o, d, day in random_legs(3, 500) if None not in (p, f)}
    there, own = defaultdict(set), defaultdict(list)
    for p, f, o, d, day in known.values():
        if None not in (o, d, day):
            own[p].append((day, f, d))
    for p, flights in own.items():
        flights.sort()
        for (day, _, country), (until, *_) in zip(flights, flights[1:]):
            for n in range((until - day).days + 1):
                there[country, day + dt.timedelta(n)].add(p)
    want = {}
    for (country, day), people in sorted(there.items()):
        if len(people) > want.get(country, (0,))[0]:
            want[country] = (len(people), day)
    got = itineraries.peak_visitors(spark.createDataFrame(list(known.values()), LEGS_SCHEMA))
    assert {c: (n, day) for c, n, day in rows(got)} == want and len(want) == 4


def test_peaks_and_gaps_stand_out_but_busy_mondays_do_not(spark):
    flights = []
    for n in range(140):
        day = FIRST + dt.timedelta(n)
        count = 30 if day.weekday() == 0 else 16
        count = {70: 50, 84: 0}.get(n, count)
        flights += [(day, "uk", "fr")] * count
    table = spark.createDataFrame(flights, "flight_date date, origin string, destination string")
    found = seasons.unusual_route_days(table)
    assert found.count() == 140
    marked = rows(found.where("verdict is not null").select("flight_date", "num_flights", "verdict"), "flight_date")
    # Both days are Tuesdays, so each is among the days around the other.
    assert marked == [(FIRST + dt.timedelta(70), 50, "peak"), (FIRST + dt.timedelta(84), 0, "gap")]
    assert rows(seasons.unusual_route_days(table.limit(0))) == []


def test_a_passenger_with_one_flight_stays_nowhere(spark):
    assert rows(itineraries.peak_visitors(legs(spark, "1+2 1 uk fr 2019-01-01"))) == []
