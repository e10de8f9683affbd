"""One trusted row per passenger and flight, from every leg that names both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.conversion import blank_to_null
from flightdeck.operators.traffic import flights_table


def tidy_country(country: Column) -> Column:
    """A country without white space around it, in lower case; null if nothing is left."""
    return blank_to_null(F.lower(F.regexp_replace(country, r"^\s+|\s+$", "")))


def clean_legs(legs: DataFrame) -> DataFrame:
    """One row per passenger and flight, with the day and route of the flight.

    Most of a flight's legs agree on its route, and its day is the smallest they name
    (see :func:`flights_table`), so a leg that says otherwise is repaired. Columns:
    passenger_id, flight_id, flight_date, origin, destination, num_rows (the legs it
    stands for) and repaired_rows (those that said something else). Legs without a
    passenger or flight id are left out.
    """
    flights = flights_table(
        legs.withColumns({name: tidy_country(F.col(name)) for name in ("origin", "destination")})
    ).select("flight_id", *(F.col(name).alias(f"true_{name}") for name in ("flight_date", "origin", "destination")))
    # Repeated rows collapse before the join, so a shared account costs one row per flight.
    given = ["passenger_id", "flight_id", "flight_date", "origin", "destination"]
    known = legs.where("passenger_id is not null and flight_id is not null")
    known = known.groupBy(*given).agg(F.count(F.lit(1)).alias("num_rows"))
    right = F.lit(True)
    for name in given[2:]:
        right &= F.col(name).eqNullSafe(F.col(f"true_{name}"))
    return (
        known.join(flights, "flight_id")
        .groupBy("passenger_id", "flight_id")
        .agg(
            *(F.first(f"true_{name}").alias(name) for name in given[2:]),
            F.sum("num_rows").alias("num_rows"),
            F.sum(F.when(right, 0).otherwise(F.col("num_rows"))).alias("repaired_rows"),
        )
    )
