"""Passengers who may be registered under several ids: names equal or one typing error apart.

Two names are one edit apart only if they, or what is left of them without one
character, have a text in common. Each name is therefore filed under itself and under
all texts with one character less, and only names filed alike are compared. Everything
works on different names, not on ids, so a name that many people have costs as much as
any other.

Tables of names are small as files and large in memory, so none is broadcast: every
join is asked to sort and merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import Scratch


def full_names(passengers: DataFrame) -> DataFrame:
    """Distinct passenger_id and name: lower case, with single spaces and none at the ends."""
    name = F.concat_ws(" ", "first_name", "last_name")
    name = F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)\s+", " "), "^ | $", ""))
    known = passengers.dropna(subset=["passenger_id", "first_name", "last_name"])
    return known.select("passenger_id", name.alias("name")).where("name <> ''").distinct()


def near_names(names: DataFrame) -> DataFrame:
    """Pairs of different names one edit apart, both ways: name, other, edits; and each name with itself."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.xxhash64(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))),
    )
    filed = names.select("name", F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64("name")))).alias("file"))
    pairs = filed.join(filed.select(F.col("name").alias("other"), "file").hint("merge"), "file").where("name <> other")
    pairs = pairs.select("name", "other").distinct().where(F.levenshtein("name", "other", 1) == 1)
    return pairs.withColumn("edits", F.lit(1)).unionByName(
        names.select("name", F.col("name").alias("other"), F.lit(0).alias("edits"))
    )


def passenger_matches(passengers: DataFrame) -> DataFrame:
    """For each passenger id, the other ids with a name at most one edit away.

    Columns: passenger_id, matches (how many ids), match_id (the nearest, ties to the
    smallest id) and edits (between the two). Ids without a match have no row. An id can
    have several names, and the nearest count.
    """
    scratch = Scratch(passengers.sparkSession, "passenger-matches")
    named = scratch.store(full_names(passengers), "named")
    several = named.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    several = scratch.store(named.join(several.select("passenger_id").hint("merge"), "passenger_id"), "several")
    owners = named.join(several.select("passenger_id").distinct().hint("merge"), "passenger_id", "left_anti")
    # Per name: ids with no other name, counted, and the two smallest of all ids.
    sole = owners.groupBy("name").agg(F.count(F.lit(1)).alias("sole"))
    low = named.groupBy("name").agg(F.min("passenger_id").alias("low"))
    next_low = named.join(low.hint("merge"), "name").where("passenger_id > low").groupBy("name")
    low = low.join(next_low.agg(F.min("passenger_id").alias("next_low")).hint("merge"), "name", "left").join(sole.hint("merge"), "name", "left")
    low = scratch.store(low.fillna(0, ["sole"]), "names")
    near = scratch.store(near_names(low.select("name")), "near")

    found = near.join(low.withColumnRenamed("name", "other").hint("merge"), "other").select(
        "name", "other", "sole", F.explode(F.array("low", "next_low")).alias("id"), "edits"
    )
    nearest = F.array_sort(F.collect_set(F.struct("edits", "id"))).alias("nearest")
    candidates = found.where("id is not null").groupBy("name").agg(nearest)
    # Ids with one name see the sole owners near it and the ids with several names near it.
    around = near.join(low.select(F.col("name").alias("other"), "sole").hint("merge"), "other").groupBy("name")
    around = around.agg(F.sum("sole").alias("near_sole"))
    others = several.select(F.col("name").alias("other"), F.col("passenger_id").alias("other_id"))
    near_several = near.join(others.hint("merge"), "other").select("name", "other_id").distinct()
    counted = near_several.groupBy("name").agg(F.count(F.lit(1)).alias("near_several"))
    one_name = owners.join(around.hint("merge"), "name").join(counted.hint("merge"), "name", "left").select(
        "passenger_id", (F.col("near_sole") + F.coalesce("near_several", F.lit(0)) - 1).alias("matches")
    )
    # Ids with several names: names near any of them count once.
    reached = several.join(near.hint("merge"), "name").select("passenger_id", "other").distinct()
    sole_ids = reached.join(low.select(F.col("name").alias("other"), "sole").hint("merge"), "other").groupBy("passenger_id")
    several_ids = reached.join(others.hint("merge"), "other").select("passenger_id", "other_id").distinct().groupBy("passenger_id")
    many_names = (
        sole_ids.agg(F.sum("sole").alias("near_sole"))
        .join(several_ids.agg(F.count(F.lit(1)).alias("near_several")).hint("merge"), "passenger_id")
        .select("passenger_id", (F.col("near_sole") + F.col("near_several") - 1).alias("matches"))
    )
    counts = one_name.unionByName(many_names).where("matches > 0")
    best = (
        named.join(candidates.hint("merge"), "name")
        .select("passenger_id", F.get(F.filter("nearest", lambda c: c["id"] != F.col("passenger_id")), F.lit(0)).alias("match"))
        .groupBy("passenger_id")
        .agg(F.min("match").alias("match"))
    )
    return counts.join(best.hint("merge"), "passenger_id").select(
        "passenger_id", "matches", F.col("match.id").alias("match_id"), F.col("match.edits").alias("edits")
    )
