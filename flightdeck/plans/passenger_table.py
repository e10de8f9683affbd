"""The legs, stored so that single passengers can be fetched without reading everyone's.

The table is in buckets by passenger, sorted within each. A few passengers are named in
the filter, so Spark opens only their buckets and skips the row groups of others. Many
passengers are joined: the stored side keeps its place and only the ids move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEW = 1000  # passengers that a filter names one by one


def write_by_passenger(legs: DataFrame, table: str, path: str, buckets: int = 64) -> DataFrame:
    """Write ``legs`` as the catalog table ``table`` with its files under ``path``, replacing both.

    Choose ``buckets`` so that one of them takes a task about a minute to read. A bucket
    too large for one task to sort, such as that of a shared account, is written by several.
    """
    placed = legs.hint("rebalance", buckets, F.col("passenger_id"))
    writer = placed.write.bucketBy(buckets, "passenger_id").sortBy("passenger_id")
    writer.mode("overwrite").option("path", path).format("parquet").saveAsTable(table)
    return legs.sparkSession.table(table)


def histories(spark: SparkSession, table: str, passengers: DataFrame) -> DataFrame:
    """All stored legs of the passengers in column passenger_id, each as often as it is stored."""
    stored = spark.table(table)
    asked = passengers.select("passenger_id").dropna().distinct()
    few = asked.limit(FEW + 1).collect()
    if len(few) <= FEW:
        return stored.where(F.col("passenger_id").isin([row.passenger_id for row in few]))
    # Only the ids are held in memory; the stored legs pass by unsorted.
    return stored.join(asked.hint("shuffle_hash"), "passenger_id", "left_semi").select(stored.columns)
