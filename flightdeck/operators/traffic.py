"""Flights, routes and traffic derived from typed legs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import Scratch, shuffle_parallelism

LEGS_PER_TASK = 1_000_000


def flights_table(legs: DataFrame) -> DataFrame:
    """One row per non-null flight id.

    Columns: flight_id, flight_date (the smallest of its legs), origin and
    destination (the pair that most legs name, ties to the smaller one),
    num_legs (repeats counted) and passengers (distinct ids).
    """
    known = legs.where(F.col("flight_id").isNotNull())
    flights = known.groupBy("flight_id").agg(
        F.min("flight_date").alias("flight_date"),
        F.count(F.lit(1)).alias("num_legs"),
        F.count_distinct("passenger_id").alias("passengers"),
    )
    most_named = F.min(F.struct(-F.col("named"), "origin", "destination")).alias("route")
    routes = (
        known.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("flight_id", "origin", "destination")
        .agg(F.count(F.lit(1)).alias("named"))
        .groupBy("flight_id")
        .agg(most_named)
    )
    return flights.join(routes, "flight_id", "left").select(
        "flight_id", "flight_date", "route.origin", "route.destination", "num_legs", "passengers"
    )


def passenger_routes(legs: DataFrame) -> DataFrame:
    """Legs per passenger, origin and destination; legs that lack an id or an end are left out."""
    return (
        legs.dropna(subset=["passenger_id", "flight_id", "origin", "destination"])
        .groupBy("passenger_id", "origin", "destination")
        .agg(F.count(F.lit(1)).alias("num_flights"))
    )


def _levels(rows: DataFrame, names: list[str]) -> DataFrame:
    """Each row once for every level: a number whose bits tell which of ``names`` are kept, the others being null."""
    rows = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
    kept = {name: F.when(F.col("level").bitwiseAND(F.lit(2**i)) > 0, F.col(name)) for i, name in enumerate(names)}
    return rows.withColumns(kept)


def traffic_report(legs: DataFrame) -> DataFrame:
    """Traffic at every combination of month, origin and destination.

    ``level`` names the columns of a row's group, or is ``all``; the other
    columns are null. All rows of a passenger meet in one task, which removes repeats at
    every level, so only counts leave it. The same holds for flights.
    """
    names = ["month", "origin", "destination"]
    groups = ["level", *names]
    legs = legs.withColumn("month", F.month("flight_date"))
    flights = legs.groupBy(*names, "flight_id").agg(F.count("flight_id").alias("legs"))
    flights = Scratch(legs.sparkSession, "traffic").store(flights, "flights")
    total = flights.agg(F.sum("legs")).first()[0] or 0
    parts = max(shuffle_parallelism(legs.sparkSession), total // LEGS_PER_TASK)

    def distinct(rows: DataFrame, key: str) -> DataFrame:
        seen = rows.where(F.col(key).isNotNull()).select(*names, key).distinct().repartition(parts, key)
        return _levels(seen, names).distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias("seen"))

    num_flights = _levels(flights.groupBy(*names).agg(F.sum("legs").alias("legs")), names)
    none = F.lit(0).cast("long")
    counts = [
        num_flights.select(*groups, F.col("legs").alias("num_flights"), none.alias("distinct_flights"), none.alias("passengers")),
        distinct(flights, "flight_id").select(*groups, none, "seen", none),
        distinct(legs, "passenger_id").select(*groups, none, none, "seen"),
    ]
    figures = ["num_flights", "distinct_flights", "passengers"]
    report = reduce(DataFrame.union, counts).groupBy(*groups).agg(*(F.sum(name).alias(name) for name in figures))
    kept = [F.when(F.col("level").bitwiseAND(F.lit(2**i)) > 0, F.lit(name)) for i, name in enumerate(names)]
    level = F.when(F.col("level") == 0, "all").otherwise(F.concat_ws("+", *kept))
    return report.select(level.alias("level"), *names, *figures)


def passenger_retention(legs: DataFrame) -> DataFrame:
    """Passengers by the month of their first flight and the months until they fly again.

    Columns: cohort (first day of that month), months_later, passengers,
    cohort_size, share.
    """
    months = (
        legs.dropna(subset=["passenger_id", "flight_id", "flight_date"])
        .select("passenger_id", F.trunc("flight_date", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("passenger_id"))  # a row for each month
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counted = (
        months.withColumn("cohort", first)
        .groupBy("cohort", later)
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    # Everyone of a cohort flies in its first month.
    size = F.max("passengers").over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).withColumn(
        "share", F.col("passengers") / F.col("cohort_size")
    )
