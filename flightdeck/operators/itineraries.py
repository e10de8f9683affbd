"""What passengers did between their flights: where they came from and where they stayed.

A shared booking account can own a large share of all legs. Its legs are collapsed to
the days on which it flew before anything is put in order, so no task ever sorts more
than a passenger's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_earlier_legs(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Each delivery beside the passenger's last leg of an earlier day.

    The last leg is the largest by flight_date, flight_id, origin and destination,
    nulls first. Adds previous_flight_id, previous_destination, previous_date,
    days_since and connects (whether that leg landed where the delivered one starts).
    All are null without an earlier leg. Repeated deliveries stay repeated.
    """
    leg = F.struct("flight_date", "flight_id", "origin", "destination")
    days = (
        history.where("passenger_id is not null and flight_date is not null")
        .groupBy("passenger_id", "flight_date")
        .agg(F.max(leg).alias("leg"))
    )
    asked = deliveries.select("passenger_id", "flight_date").dropna().distinct()
    asked = asked.withColumn("leg", F.lit(None).cast(days.schema["leg"].dataType))
    earlier = (
        Window.partitionBy("passenger_id")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    found = (
        days.withColumn("asked", F.lit(False))
        .unionByName(asked.withColumn("asked", F.lit(True)))
        .withColumn("previous", F.last("leg", ignorenulls=True).over(earlier))
        .where("asked and previous is not null")
        .select("passenger_id", "flight_date", "previous")
    )
    return deliveries.join(found, ["passenger_id", "flight_date"], "left").select(
        *(deliveries[name] for name in deliveries.columns),
        F.col("previous.flight_id").alias("previous_flight_id"),
        F.col("previous.destination").alias("previous_destination"),
        F.col("previous.flight_date").alias("previous_date"),
        F.datediff(deliveries["flight_date"], "previous.flight_date").alias("days_since"),
        (F.col("previous.destination") == deliveries["origin"]).alias("connects"),
    )


def stays(legs: DataFrame) -> DataFrame:
    """Where passengers stayed between two flights: passenger_id, country, first_day, last_day.

    ``legs`` has one row per passenger and flight. After each leg but their last, a
    passenger stays where it landed until the day of their next one. Stays that overlap
    in one country are one.
    """
    legs = legs.dropna(subset=["passenger_id", "flight_date", "origin", "destination"])
    in_day = Window.partitionBy("passenger_id", "flight_date")
    legs = legs.withColumn("later", F.col("flight_id") < F.max("flight_id").over(in_day))
    # A leg with another one on its day opens a stay of that day only.
    short = legs.where("later").select(
        "passenger_id", F.col("destination").alias("country"), F.col("flight_date").alias("first_day"),
        F.col("flight_date").alias("last_day"),
    )
    by_day = Window.partitionBy("passenger_id").orderBy("flight_date")
    long = legs.where("not later").select(
        "passenger_id", F.col("destination").alias("country"), F.col("flight_date").alias("first_day"),
        F.lead("flight_date").over(by_day).alias("last_day"),
    )
    found = short.distinct().unionByName(long.where("last_day is not null"))
    ordered = Window.partitionBy("passenger_id", "country").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.coalesce(F.col("first_day") <= reached, F.lit(False))
    return (
        found.withColumn("opens", (~joins).cast("int"))
        .withColumn("stay", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("passenger_id", "country", "stay")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("stay")
    )


def peak_visitors(legs: DataFrame) -> DataFrame:
    """For each country, the most passengers who stayed there on one day, and the first such day.

    Arrivals add one and the days after departures take one off. Both are summed by
    country and day first, so the running total has a row per day, not per stay.
    """
    change = F.explode(
        F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")),
        )
    )
    days = stays(legs).select("country", change.alias("event")).groupBy("country", "event.day")
    running = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.agg(F.sum("event.change").alias("change"))
        .withColumn("visitors", F.sum("change").over(running))
        .groupBy("country")
        .agg(F.max(F.struct("visitors", (-F.unix_date("day")).alias("day"))).alias("peak"))
        .select("country", "peak.visitors", F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"))
    )
