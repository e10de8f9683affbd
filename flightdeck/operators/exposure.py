"""Tracing an outbreak through shared flights.

A chain of flights starts with one from the country of the outbreak. Each further
flight leaves on a later day and shares a passenger with the one before. The
flights are found level by level: those that need one more flight than the last
level, until a level is empty. Each level is stored, so the plan of a round does
not grow and a lost executor costs no earlier round.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import Scratch


def exposed_passengers(legs: DataFrame, country: str, shared_accounts: Collection[int] = ()) -> DataFrame:
    """Passengers on a flight that ends a chain from ``country``.

    Columns: passenger_id, exposed_on (the earliest day of such a flight) and
    degree (the fewest flights of any such chain, 1 on a flight from ``country``).
    A flight's day is the smallest date among its legs; flights without one do not
    count. ``shared_accounts`` are booking accounts of many people: they can be
    exposed, but do not link flights.
    """
    spark = legs.sparkSession
    scratch = Scratch(spark, "exposure")
    known = legs.where("passenger_id is not null and flight_id is not null")
    flights = known.groupBy("flight_id").agg(
        F.min("flight_date").alias("day"), F.max(F.col("origin") == country).alias("starts")
    )
    flights = scratch.store(flights.where("day is not null"), "flights")
    seats = known.select("passenger_id", "flight_id").distinct()
    seats = scratch.store(seats.join(flights.select("flight_id", "day"), "flight_id"), "seats")
    links = seats.where(~F.col("passenger_id").isin(*shared_accounts)) if shared_accounts else seats

    degree = 1
    last = scratch.store(flights.where("starts").select("flight_id"), "reached/degree=1")
    while True:
        # The folder names of the levels are read as the column ``degree``.
        reached = spark.read.schema("flight_id int, degree int").parquet(f"{scratch.path}/reached")
        if last.isEmpty():
            break
        carriers = (
            links.join(last, "flight_id", "left_semi")
            .groupBy("passenger_id")
            .agg(F.min("day").alias("since"))
        )
        later = links.join(carriers, "passenger_id").where("day > since").select("flight_id").distinct()
        degree += 1
        last = scratch.store(later.join(reached, "flight_id", "left_anti"), f"reached/degree={degree}")
    return (
        seats.join(reached, "flight_id")
        .groupBy("passenger_id")
        .agg(F.min("day").alias("exposed_on"), F.min("degree").alias("degree"))
    )
