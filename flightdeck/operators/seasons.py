"""Days on which a route had other traffic than its season and weekday suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unusual_route_days(flights: DataFrame, weeks: int = 4, deviations: float = 3) -> DataFrame:
    """Every route on every day of the history, with what one would expect.

    ``flights`` has a row for each flight. Columns: origin, destination, flight_date,
    num_flights, expected (the mean of the same weekday in ``weeks`` weeks before and
    after, as far as the history goes) and verdict: peak or gap if the two differ by
    more than ``deviations`` times the square root of (expected + 1), else null.
    """
    counted = (
        flights.dropna(subset=["flight_date", "origin", "destination"])
        .groupBy("origin", "destination", "flight_date")
        .agg(F.count(F.lit(1)).alias("num_flights"))
    )
    history = counted.agg(F.min("flight_date").alias("first"), F.max("flight_date").alias("last"))
    first, last = history.first()
    if first is None:
        first = last = F.lit(None).cast("date")
    # One list per route with a place for each day, then a row for each place.
    days = F.sequence(F.lit(first), F.lit(last))
    every = (
        counted.select("origin", "destination")
        .distinct()
        .select("origin", "destination", F.explode(days).alias("flight_date"))
        .join(counted, ["origin", "destination", "flight_date"], "left")
        .fillna(0, ["num_flights"])
    )
    route = Window.partitionBy("origin", "destination").orderBy("flight_date")
    around = [F.lag("num_flights", 7 * week).over(route) for week in range(-weeks, weeks + 1) if week]
    found = F.array_compact(F.array(*around))
    total = F.aggregate(found, F.lit(0).cast("long"), lambda a, b: a + b)
    expected = F.when(F.size(found) > 0, total / F.size(found))
    off = F.col("num_flights") - F.col("expected")
    limit = deviations * F.sqrt(F.col("expected") + 1)
    verdict = F.when(off > limit, "peak").when(-off > limit, "gap")
    return every.withColumn("expected", expected).withColumn("verdict", verdict)
