"""Alerts for busy passengers, against a recount after every delivery."""

import datetime as dt
import random

from helpers import rows

from flightdeck.sources.tables import LEGS_SCHEMA
from flightdeck.streaming import alerts

FIRST = dt.date(2019, 1, 1)
RAW = "date string, flightId string, passengerId string, to string, from string, receivedAt timestamp_ntz"


def busy(legs, flights, days):
    for start in {day for _, day in legs}:
        if len({f for f, day in legs if 0 <= (day - start).days < days}) >= flights:
            return True
    return False


def test_each_passenger_is_alerted_once_and_at_the_right_delivery(spark, tmp_path):
    rnd = random.Random(4)
    leg = lambda: (rnd.randrange(25), rnd.randrange(60), FIRST + dt.timedelta(rnd.randrange(50)))
    history = [leg() for _ in range(100)] + [(0, n, FIRST) for n in range(40)]
    delivered = sorted((dt.datetime(2019, 3, 1) + dt.timedelta(hours=rnd.randrange(200)), *leg()) for _ in range(120))
    want = {}
    for passenger in range(25):
        known = [(f, day) for p, f, day in history if p == passenger]
        if not busy(known, 4, 7):
            for at, p, f, day in delivered:
                known += [(f, day)] * (p == passenger)
                # Deliveries of the same moment count together, which is the same moment.
                if p == passenger and busy(known, 4, 7):
                    want[passenger] = at
                    break
    assert 3 < len(want) < 25

    past = spark.createDataFrame([(p, f, "a", "b", day) for p, f, day in history] + [(None, 1, "a", "b", FIRST)], LEGS_SCHEMA)
    source, state, checkpoint = (str(tmp_path / name) for name in ("in", "state", "checkpoint"))
    for part in range(4):
        raw = [(str(day), str(f), str(p), "b", "a", at) for at, p, f, day in delivered[part * 30 : part * 30 + 30]]
        raw += raw[:2] + [(str(FIRST), str(n), "3", "b", "a", None) for n in range(9)]
        spark.createDataFrame(raw, RAW).coalesce(1).write.mode("append").parquet(source)
        if part != 0:  # one run takes two files, and the last finds the others done
            got = alerts.alert_busy_passengers(spark, past, source, state, checkpoint, 4, 7, max_files_per_trigger=1)
    assert sorted(rows(got)) == sorted(want.items())
    again = alerts.alert_busy_passengers(spark, past, source, state, checkpoint, 4, 7)
    assert sorted(rows(again)) == sorted(want.items())
