"""Activity counts and frequent-flyer rankings.

"Number of flights" in the period reports counts legs (one passenger on one
flight), repeated rows included; legs with a null flight id count nothing.
``distinct_flights_per_bucket`` offers the other reading, distinct flights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Bucket = Column | str | Callable[[DataFrame], Column]


def _bucket_column(legs: DataFrame, bucket: Bucket) -> Column:
    if callable(bucket) and not isinstance(bucket, Column):
        return bucket(legs)
    if isinstance(bucket, str):
        return F.expr(bucket)
    return bucket


def legs_per_bucket(legs: DataFrame, bucket: Bucket, name: str) -> DataFrame:
    """Count legs with a non-null flight id per caller-supplied bucket.

    ``bucket`` is a Column, a SQL expression over the leg columns, or a
    function of the legs DataFrame returning a Column. Buckets without legs
    have no row; a null bucket is a row of its own. Columns: ``name``,
    ``num_flights`` (bigint).
    """
    return legs.groupBy(_bucket_column(legs, bucket).alias(name)).agg(
        F.count("flight_id").alias("num_flights")
    )


def legs_per_month(legs: DataFrame) -> DataFrame:
    """Legs per month number 1-12, merging years."""
    return legs_per_bucket(legs, F.month("flight_date"), "month")


def legs_per_year(legs: DataFrame) -> DataFrame:
    """Legs per calendar year."""
    return legs_per_bucket(legs, F.year("flight_date"), "year")


def legs_per_day_of_month(legs: DataFrame) -> DataFrame:
    """Legs per day of the month 1-31, merging months and years."""
    return legs_per_bucket(legs, F.dayofmonth("flight_date"), "day")


def legs_per_year_month(legs: DataFrame) -> DataFrame:
    """Legs per calendar month, keeping years apart; the bucket is the month's first day."""
    return legs_per_bucket(legs, F.trunc("flight_date", "month"), "year_month")


def legs_per_weekday(legs: DataFrame) -> DataFrame:
    """Legs per ISO weekday, 1 = Monday to 7 = Sunday."""
    return legs_per_bucket(legs, F.weekday("flight_date") + 1, "weekday")


def distinct_flights_per_bucket(
    legs: DataFrame, bucket: Bucket, name: str, relative_error: float | None = None
) -> DataFrame:
    """Distinct non-null flight ids per bucket.

    With ``relative_error`` set, the count is a HyperLogLog++ estimate with
    that relative standard deviation: fixed memory per bucket, whatever the
    history size, and insensitive to repeated legs.
    """
    if relative_error is None:
        measure = F.count_distinct("flight_id")
    else:
        measure = F.approx_count_distinct("flight_id", rsd=relative_error)
    return legs.groupBy(_bucket_column(legs, bucket).alias(name)).agg(
        measure.cast("bigint").alias("num_flights")
    )


def distinct_flights_per_month(legs: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Distinct flights per month number, merging years; a flight dated in two months counts in both."""
    return distinct_flights_per_bucket(legs, F.month("flight_date"), "month", relative_error)


def legs_per_passenger(legs: DataFrame) -> DataFrame:
    """Legs with a non-null flight id per non-null passenger id (``num_flights``)."""
    return (
        legs.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count("flight_id").alias("num_flights"))
    )


def top_passengers(scores: DataFrame, measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties going to the smaller passenger id.

    Planned as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, never a full sort.
    """
    return scores.orderBy(F.col(measure).desc(), F.col("passenger_id").asc()).limit(k)


def with_names(top: DataFrame, passengers: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Attach first and last names: one row per matching passengers row.

    A repeated id in ``passengers`` repeats the row, an absent id drops it. With
    ``keep_extra`` all further columns of ``passengers`` follow the names.
    ``top`` holds a bounded number of rows (a top-k), so it is broadcast and
    the passenger table is streamed without a shuffle.
    """
    names = passengers.where(F.col("passenger_id").isNotNull())
    if not keep_extra:
        names = names.select("passenger_id", "first_name", "last_name")
    return F.broadcast(top).join(names, "passenger_id", "inner")


def frequent_flyers(
    legs: DataFrame, passengers: DataFrame, k: int = 100, keep_extra: bool = False
) -> DataFrame:
    """The ``k`` passengers with the most legs, then their names.

    The cut is taken before the names are joined: an id missing from the
    passenger table uses a place and is not replaced. Columns: passenger_id,
    num_flights, first_name, last_name and, with ``keep_extra``, all further
    columns of ``passengers``.
    """
    top = top_passengers(legs_per_passenger(legs), "num_flights", k)
    return with_names(top, passengers, keep_extra)


def in_date_range(legs: DataFrame, start: str, end: str) -> DataFrame:
    """Legs whose flight_date lies from ``start`` through ``end``, both included."""
    return legs.where(F.col("flight_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def frequent_flyers_in_range(
    legs: DataFrame, passengers: DataFrame, start: str, end: str, k: int = 100
) -> DataFrame:
    """``frequent_flyers`` counting only legs dated from ``start`` through ``end``."""
    return frequent_flyers(in_date_range(legs, start, end), passengers, k)


def frequent_flyers_per_month(legs: DataFrame, k: int = 10) -> DataFrame:
    """Per month number, the ``k`` passengers with the most legs that month.

    Ranks are 1..k by legs descending, ties to the smaller id. The rank
    filter lets Spark insert a partial group limit before the shuffle, so
    each month's final task sees at most ``k`` rows per upstream partition.
    """
    counts = (
        legs.where(
            F.col("passenger_id").isNotNull()
            & F.col("flight_id").isNotNull()
            & F.col("flight_date").isNotNull()
        )
        .groupBy(F.month("flight_date").alias("month"), "passenger_id")
        .agg(F.count(F.lit(1)).alias("num_flights"))
    )
    order = Window.partitionBy("month").orderBy(
        F.col("num_flights").desc(), F.col("passenger_id").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("month", "rank", "passenger_id", "num_flights")
    )


def unknown_passengers(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Leg passenger ids absent from the passenger table, with their leg rows (``num_legs``).

    Legs are counted first, so the anti-join sees one row per passenger.
    """
    counts = (
        legs.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("num_legs"))
    )
    known = passengers.where(F.col("passenger_id").isNotNull()).select("passenger_id")
    return counts.join(known, "passenger_id", "left_anti")
