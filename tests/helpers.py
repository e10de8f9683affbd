"""Build small typed tables from a compact leg notation.

A leg is written ``passengers flight origin destination date``; ``1+2``
means one row for each of passengers 1 and 2 and ``-`` is null.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flightdeck.sources.tables import LEGS_SCHEMA, PASSENGERS_SCHEMA


def data_root() -> str:
    """The folder of the test tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _value(text: str):
    return None if text == "-" else text


def leg_rows(*specs: str) -> list[tuple]:
    rows = []
    for spec in specs:
        people, flight, origin, dest, date = spec.split()
        for person in people.split("+"):
            rows.append(
                (
                    None if person == "-" else int(person),
                    None if flight == "-" else int(flight),
                    _value(origin),
                    _value(dest),
                    None if date == "-" else dt.date.fromisoformat(date),
                )
            )
    return rows


def legs(spark, *specs: str):
    return spark.createDataFrame(leg_rows(*specs), LEGS_SCHEMA)


def passengers(spark, rows=((1, "Ada", "Berg"), (2, "Bo", "Lind"))):
    return spark.createDataFrame(list(rows), PASSENGERS_SCHEMA)


def rows(df, *order):
    out = df.orderBy(*order) if order else df
    return [tuple(r) for r in out.collect()]
