"""Closing the books on flight days while late deliveries stream in.

A delivery is in time if it is received at most ``grace`` days after its flight. A
flight day is published once no delivery of it can be in time any more.

The stream has two watermarks. One follows the days of receipt, the other the moments
at which the days of the delivered flights close, and Spark goes by the slower one. So
a day stays open until the receipts have passed its end, however early some flights are
announced. Spark's state then holds the different legs of open days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.tables import ARRIVAL_TABLE, LEG_COLUMNS, read_raw, typed_legs
from flightdeck.streaming.arrivals import arrival_stream

LEG = list(LEG_COLUMNS.values())


def _sorted_out(deliveries: DataFrame, grace: int) -> dict[str, DataFrame]:
    """Deliveries in time (with ``closes_at``, when their day closes), late ones and unusable ones."""
    usable = F.col("flight_date").isNotNull() & F.col("received_at").isNotNull()
    closes = F.date_add("flight_date", grace + 1)
    late = F.to_date("received_at") >= closes
    return {
        "in_time": deliveries.where(usable & ~late).withColumn("closes_at", closes.cast("timestamp")),
        "late": deliveries.where(usable & late),
        "unusable": deliveries.where(~usable),
    }


def _closed_days(deliveries: DataFrame, grace: int) -> DataFrame:
    in_time = _sorted_out(deliveries, grace)["in_time"].select(*LEG, "closes_at")
    empty = [F.lit(None).cast(in_time.schema[name].dataType).alias(name) for name in LEG]
    received = F.to_date("received_at").cast("timestamp").alias("closes_at")
    ticks = deliveries.where("received_at is not null").select(*empty, received)
    both = in_time.withWatermark("closes_at", "0 seconds").unionByName(ticks.withWatermark("closes_at", "0 seconds"))
    legs = both.groupBy(*LEG, "closes_at").agg(F.count(F.lit(1)).alias("deliveries"))
    return legs.groupBy("flight_date", "closes_at").agg(F.count("flight_date").alias("legs"))


def close_flight_days(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    grace: int = 7,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the deliveries available now and return the state of the books.

    Deliveries must arrive in the order of their receipt. Writes three tables under
    ``out_dir``: ``closed`` (published days with their different legs), ``late`` and
    ``unusable`` (deliveries without flight day or receipt). A rerun with the same
    folders resumes where the last one stopped and writes nothing twice.
    """

    def run(name: str, rows) -> None:
        deliveries = arrival_stream(spark, source_dir, max_files_per_trigger)
        query = (
            rows(deliveries)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(availableNow=True)
            .start(f"{out_dir}/{name}")
        )
        query.awaitTermination()

    run("closed", lambda deliveries: _closed_days(deliveries, grace))
    for name in ("late", "unusable"):
        run(name, lambda deliveries, name=name: _sorted_out(deliveries, grace)[name])
    return books(spark, source_dir, out_dir, grace)


def books(spark: SparkSession, source_dir: str, out_dir: str, grace: int = 7) -> DataFrame:
    """Columns flight_date, legs (delivered in time) and late_rows, for every day with either.

    Published days come from their table. The legs of days that are still open are
    counted from the deliveries so far.
    """
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{out_dir}/{name}")
    closed = read("closed", "flight_date date, legs long").where("flight_date is not null")
    deliveries = typed_legs(read_raw(spark, source_dir), ARRIVAL_TABLE)
    still_open = _sorted_out(deliveries, grace)["in_time"].join(closed, "flight_date", "left_anti").select(LEG)
    still_open = still_open.distinct().groupBy("flight_date").agg(F.count(F.lit(1)).alias("legs"))
    late = read("late", "flight_date date").groupBy("flight_date").agg(F.count(F.lit(1)).alias("late_rows"))
    return closed.unionByName(still_open).join(late, "flight_date", "full").fillna(0, ["legs", "late_rows"])
