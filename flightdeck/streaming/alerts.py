"""One alert for each passenger whom a late delivery makes a busy one.

A passenger is busy with ``flights`` different flights in ``days`` days in a row. A
late leg can fall anywhere in their history, so the alert needs the past: a table holds
what can still matter of it, and each batch reads the rows of its own passengers only.
Those who were busy from the start are set aside once, frequent flyers and shared
accounts among them, so no batch ever meets their long histories.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.session import path_exists
from flightdeck.streaming.arrivals import arrival_stream

BEFORE = "0001-01-01 00:00:00"  # when the starting history was known
KNOWN = "passenger_id int, flight_id int, flight_date date, known_at timestamp_ntz"


def _first_known(legs: DataFrame, flights: int) -> DataFrame:
    """The first ``flights`` flights known of each passenger and day; more add nothing."""
    legs = legs.dropna().groupBy("passenger_id", "flight_id", "flight_date").agg(F.min("known_at").alias("known_at"))
    in_day = Window.partitionBy("passenger_id", "flight_date").orderBy("known_at", "flight_id")
    return legs.withColumn("place", F.row_number().over(in_day)).where(F.col("place") <= flights).drop("place")


def _full_spans(legs: DataFrame, flights: int, days: int) -> DataFrame:
    """The spans of ``days`` days with ``flights`` different flights: passenger_id, ``start`` and the flights ``near``.

    Only spans that start with a flight are looked at: any other holds no more than the next of those.
    """
    day = F.unix_date("flight_date")
    span = Window.partitionBy("passenger_id").orderBy(day).rangeBetween(0, days - 1)
    near = F.collect_list(F.struct("flight_id", "known_at")).over(span).alias("near")
    spans = _first_known(legs, flights).select("passenger_id", F.col("flight_date").alias("start"), near)
    return spans.where(F.size("near") >= flights).where(F.size(F.array_distinct("near.flight_id")) >= flights)


def busy_since(legs: DataFrame, flights: int = 10, days: int = 30) -> DataFrame:
    """Passengers who are busy, and since when that is known.

    ``legs`` has the columns passenger_id, flight_id, flight_date and known_at.
    """
    known = (
        _full_spans(legs, flights, days)
        .select("passenger_id", "start", F.inline("near"))
        .groupBy("passenger_id", "start", "flight_id")
        .agg(F.min("known_at").alias("known_at"))
    )
    last = F.get(F.array_sort(F.collect_list("known_at")), F.lit(flights - 1)).alias("known_at")
    full = known.groupBy("passenger_id", "start").agg(last)
    return full.groupBy("passenger_id").agg(F.min("known_at").alias("known_at"))


def alert_busy_passengers(
    spark: SparkSession,
    history: DataFrame,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    flights: int = 10,
    days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the deliveries available now and return all alerts so far.

    Columns: passenger_id and alerted_at, the receipt that made the passenger busy.
    Deliveries must arrive in the order of their receipt. Legs without passenger,
    flight or day and deliveries without a receipt are ignored. Each batch writes its
    alerts once under its own number, so a stop and a restart repeat none.
    """
    at = lambda name: f"{state_dir}/{name}"
    if not path_exists(spark, at("past/_SUCCESS")):
        legs = history.select("passenger_id", "flight_id", "flight_date", F.lit(BEFORE).cast("timestamp_ntz").alias("known_at"))
        _full_spans(legs, flights, days).select("passenger_id").distinct().write.mode("overwrite").parquet(at("busy"))
        quiet = legs.join(spark.read.parquet(at("busy")), "passenger_id", "left_anti")
        past = _first_known(quiet, flights).repartition("passenger_id").sortWithinPartitions("passenger_id")
        past.write.mode("overwrite").parquet(at("past"))

    def alerts(before: int | None = None) -> DataFrame:
        try:
            found = spark.read.parquet(at("alerts"))
        except AnalysisException:  # before the first batch
            return spark.createDataFrame([], "passenger_id int, alerted_at timestamp_ntz, batch int")
        return found if before is None else found.where(F.col("batch") < before)

    def apply(rows: DataFrame, batch: int) -> None:
        rows = rows.select("passenger_id", "flight_id", "flight_date", F.col("received_at").cast("timestamp_ntz").alias("known_at"))
        rows.dropna().write.mode("overwrite").parquet(at(f"deliveries/batch={batch}"))
        delivered = spark.read.schema(f"{KNOWN}, batch int").parquet(at("deliveries")).where(F.col("batch") <= batch)
        asked = delivered.where(F.col("batch") == batch).select("passenger_id").distinct()
        for settled in (spark.read.parquet(at("busy")), alerts(batch)):
            asked = asked.join(settled, "passenger_id", "left_anti")
        legs = spark.read.schema(KNOWN).parquet(at("past")).unionByName(delivered.drop("batch"))
        found = busy_since(legs.join(asked, "passenger_id", "left_semi"), flights, days)
        found.withColumnRenamed("known_at", "alerted_at").write.mode("overwrite").parquet(at(f"alerts/batch={batch}"))

    query = (
        arrival_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return alerts().select("passenger_id", "alerted_at")
