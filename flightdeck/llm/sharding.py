"""Contiguous shards of near-equal byte size.

Documents are laid out in id order. Each range of ids sums its own sizes; the
running total over those few sums places every range, and a running total
inside a range places every document. The whole length is then cut at equal
distances, and a document goes where its middle lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import Scratch, shuffle_parallelism


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put each row of ``docs`` into one of ``shards`` contiguous shards.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (from 0), slot (place in the shard, from 0). A shard's size differs from an
    equal share by less than its largest document. A null text counts as empty.
    Null ids come first; rows with one id stay in their order of reading, and
    every one has its own slot. Other columns are ignored, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    ranges = (
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        )
        .repartitionByRange(shuffle_parallelism(spark), "doc_id", "row")
        .withColumn("part", F.spark_partition_id())
    )
    ranges = Scratch(spark, "shards").store(ranges, "ranges")

    # One row for each range, so these windows see no more rows than there are partitions.
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(everything), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(everything), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )

    inside = Window.partitionBy("part").orderBy("doc_id", "row")
    end = F.col("bytes_before") + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        ranges.join(F.broadcast(starts), "part")
        .withColumn("end", end)
        .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.expr(f"cast((2 * end - size) * {shards} div (2 * all_bytes) as int)"))
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
