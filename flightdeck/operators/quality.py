"""Data-quality reports over raw and typed leg and passenger tables.

Every report is a group-by with partial (map-side) aggregation; none
collects a key's rows into one place, so a key owning a large share of the
table (a shared booking account, a busy flight) costs no more than others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.conversion import is_missing_text, to_flight_date, to_int_id
from flightdeck.sources.tables import (
    LEG_COLUMNS,
    LEG_ID_COLUMNS,
    PASSENGER_COLUMNS,
    PASSENGER_ID_COLUMNS,
    schema_problems,
    typed_legs,
)

# Raw leg columns that conversion can reject, in report order.
CONVERTED_LEG_COLUMNS = ("passengerId", "flightId", "date")


def _raw(name: str):
    return F.col(f"`{name}`")


def _bad(raw: DataFrame, name: str):
    """True when a raw value is present (non-empty after trimming) yet converts to null."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    if name in LEG_ID_COLUMNS:
        converted = to_int_id(_raw(name), types[name])
    elif name == "date":
        converted = to_flight_date(_raw(name), types[name])
    else:
        return F.lit(False)
    present = ~is_missing_text(_raw(name).cast("string"))
    return present & converted.isNull()


def conversion_rejects(raw_legs: DataFrame) -> DataFrame:
    """Raw leg rows with at least one present but unconvertible id or date.

    The five raw columns come back exactly as stored, with ``bad_columns``
    naming the offending ones in the order passengerId, flightId, date.
    """
    flags = F.array_compact(
        F.array(*[F.when(_bad(raw_legs, n), F.lit(n)) for n in CONVERTED_LEG_COLUMNS])
    )
    return (
        raw_legs.select(*[_raw(n) for n in LEG_COLUMNS], flags.alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )


def legs_profile(raw_legs: DataFrame) -> DataFrame:
    """Per raw leg column: rows, missing values, unconvertible values and distinct raw texts.

    The five columns are unpivoted into (column, value) rows first, so one
    distinct-count aggregation serves all of them.
    """
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column"),
                    _raw(n).cast("string").alias("value"),
                    is_missing_text(_raw(n).cast("string")).alias("missing"),
                    _bad(raw_legs, n).alias("bad"),
                )
                for n in LEG_COLUMNS
            ]
        )
    ).alias("cell")
    return (
        raw_legs.select(cells)
        .select("cell.*")
        .groupBy("column")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count(F.when(F.col("missing"), 1)).alias("missing"),
            F.count(F.when(F.col("bad"), 1)).alias("bad"),
            F.count_distinct(F.when(~F.col("missing"), F.col("value"))).alias("distinct_values"),
        )
    )


def duplicate_legs(legs: DataFrame) -> DataFrame:
    """(passenger, flight) combinations on more than one leg row.

    ``versions`` counts distinct (origin, destination, flight_date) triples,
    a null being a value of its own.
    """
    keys = ["passenger_id", "flight_id"]
    per_version = (
        legs.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
        .groupBy(*keys, "origin", "destination", "flight_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("num_rows") > 1)
    )


def duplicate_passenger_ids(passengers: DataFrame) -> DataFrame:
    """Passenger ids on more than one row; ``versions`` counts distinct (first, last) name pairs."""
    per_version = (
        passengers.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id", "first_name", "last_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("passenger_id")
        .agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("num_rows") > 1)
    )


def flight_date_conflicts(legs: DataFrame) -> DataFrame:
    """Flights whose legs disagree on the day or the route.

    Legs are first reduced to distinct (flight, day, route) rows with their
    row counts; per flight the distinct non-null days and complete routes are
    then counted from that much smaller table.
    """
    per_version = (
        legs.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id", "flight_date", "origin", "destination")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    route = F.when(
        F.col("origin").isNotNull() & F.col("destination").isNotNull(),
        F.struct("origin", "destination"),
    )
    return (
        per_version.groupBy("flight_id")
        .agg(
            F.count_distinct("flight_date").alias("num_dates"),
            F.count_distinct(route).alias("num_routes"),
            F.sum("n").alias("num_legs"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
        .where((F.col("num_dates") > 1) | (F.col("num_routes") > 1))
        .select("flight_id", "num_dates", "num_routes", "num_legs", "first_date", "last_date")
    )


def arrivals_dedup(arrivals: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a leg to one row.

    Deliveries are equal in the five typed leg values (nulls equal). Keeps the
    earliest non-null ``received_at`` and the number of ``deliveries``.
    """
    return arrivals.groupBy(*LEG_COLUMNS.values()).agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


SCHEMA_CHECK_COLUMNS = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


def schema_check(
    spark: SparkSession, leg_tables: Mapping[str, DataFrame], passenger_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per schema problem: (table, column, 'missing' | 'wrong type').

    Only the tables' schemas are inspected; no data is read.
    """
    rows = []
    for name, df in leg_tables.items():
        rows += [(name, c, p) for c, p in schema_problems(df.schema, LEG_COLUMNS, LEG_ID_COLUMNS)]
    for name, df in passenger_tables.items():
        rows += [
            (name, c, p)
            for c, p in schema_problems(df.schema, PASSENGER_COLUMNS, PASSENGER_ID_COLUMNS)
        ]
    return spark.createDataFrame(rows, SCHEMA_CHECK_COLUMNS)


def split_conversion(raw_legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed legs with every row kept, rejected raw rows with their bad columns)."""
    return typed_legs(raw_legs, keep_extra=False), conversion_rejects(raw_legs)
