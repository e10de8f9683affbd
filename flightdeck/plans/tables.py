"""Typed tables written once and read back by later steps and runs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import Scratch, shuffles_removed
from flightdeck.sources.tables import LEG_COLUMNS


def write_table(df: DataFrame, path: str, sort_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any previous content.

    With ``sort_by`` the rows are hash-partitioned on those columns and sorted
    within each file, so row groups cover narrow key ranges and Parquet min/max
    statistics skip them on filters. Hashing needs no sampling pass. Adaptive execution
    splits large partitions, so a larger table has more files, not more rows to sort in a task.
    """
    if sort_by:
        df = df.hint("rebalance", *map(F.col, sort_by)).sortWithinPartitions(*sort_by)
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by :func:`write_table`."""
    return spark.read.parquet(path)


def write_typed_legs(legs: DataFrame, path: str) -> DataFrame:
    """Write converted legs as a typed table (rerunning replaces it) and return it read back.

    Files are sorted by flight day and flight, so date-range reports skip the
    row groups outside their range.
    """
    write_table(legs, path, sort_by=("flight_date", "flight_id"))
    return read_table(legs.sparkSession, path)


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected raw rows to a quarantine table and return it read back."""
    write_table(rejects, path)
    return read_table(rejects.sparkSession, path)


def leg_union(*tables: DataFrame) -> DataFrame:
    """All rows of several typed leg tables, bound by name, on the five leg columns."""
    cols = ["passenger_id", "flight_id", "origin", "destination", "flight_date"]
    out = tables[0].select(*cols)
    for t in tables[1:]:
        out = out.unionByName(t.select(*cols))
    return out


def write_history(legs: DataFrame, path: str) -> None:
    """Write typed legs as a history table that :func:`merge_arrivals` can bring up to date."""
    history = legs.select(
        *LEG_COLUMNS.values(),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(False).alias("added"),
    )
    write_table(history, path)


def merge_arrivals(arrivals: DataFrame, path: str) -> DataFrame:
    """Add the delivered legs that the history table at ``path`` lacks; return it read back.

    Legs are equal in the five typed values, a null equal to a null. Repeated
    deliveries add one row with their first ``received_at``. Rows are only
    appended, so a second run with the same deliveries, or one after a run that
    stopped part way, adds just what is still missing.

    The deliveries are collapsed first and select the stored rows that equal them,
    so few deliveries are sent to the history and the history stays in place.
    """
    spark = arrivals.sparkSession
    keys = list(LEG_COLUMNS.values())
    scratch = Scratch(spark, "merge-arrivals")
    delivered = arrivals.groupBy(*keys).agg(F.min("received_at").alias("received_at"))
    delivered = scratch.store(delivered, "delivered")

    def equal(a: DataFrame, b: DataFrame) -> Column:
        return reduce(and_, (a[key].eqNullSafe(b[key]) for key in keys))

    history = read_table(spark, path).select(*keys)
    held = scratch.store(history.join(delivered, equal(history, delivered), "left_semi").distinct(), "held")
    missing = delivered.join(held, equal(delivered, held), "left_anti").withColumn("added", F.lit(True))
    missing.write.mode("append").parquet(path)
    return read_table(spark, path)
