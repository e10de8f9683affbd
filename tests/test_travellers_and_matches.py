"""Daily sketches, names one typing error apart, and legs stored by passenger."""

import datetime as dt
import random

import pytest
from helpers import legs, rows
from pyspark.sql import functions as F

from flightdeck.operators import matches
from flightdeck.plans import passenger_table
from flightdeck.sources.tables import PASSENGERS_SCHEMA

FIRST = dt.date(2019, 1, 1)


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, before = [i], last
        for j, y in enumerate(b, 1):
            last.append(min(before[j] + 1, last[-1] + 1, before[j - 1] + (x != y)))
    return last[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_equal_a_comparison_of_all(spark, seed):
    rnd = random.Random(seed)
    names = ["Ann Lee", "Anne Lee", "Ana Lee", "An Lee", "ÅNN lee", "Bo  Li", "Bo Li", "Bob Li", "李 小", "李 小龙", "Max " + "x" * 300]
    people = [(n, *rnd.choice(names).split(" ", 1)) for n in rnd.choices([*range(40), None], k=60)]
    people += [(n, "Common", "Name") for n in range(100, 160)] + [(7, "Common", "Nam"), (8, "", None), (9, " ", " ")]
    own = {}
    for i, first, last in people:
        name = " ".join(f"{first} {last}".lower().split())
        if None not in (i, first, last) and name:
            own.setdefault(i, set()).add(name)
    want = []
    for i, mine in own.items():
        near = [(min(edits(a, b) for a in mine for b in other), j) for j, other in own.items() if j != i]
        near = [found for found in near if found[0] <= 1]
        if near:
            want.append((i, len(near), min(near)[1], min(near)[0]))
    got = matches.passenger_matches(spark.createDataFrame(people, PASSENGERS_SCHEMA))
    assert sorted(rows(got)) == sorted(want)


def test_matches_broadcast_no_table_of_names(spark):
    people = spark.createDataFrame([(1, "Ada", "Berg"), (2, "Ada", "Burg")], PASSENGERS_SCHEMA)
    for df in (matches.passenger_matches(people), matches.near_names(matches.full_names(people))):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_histories_read_only_what_they_need(spark, tmp_path, monkeypatch):
    data = legs(spark, *(f"{n}+{n}+0 {n} uk fr 2019-01-01" for n in range(1, 200)), "- 1 uk fr 2019-01-01")
    for _ in range(2):  # a rerun replaces the table
        passenger_table.write_by_passenger(data, "legs_by_passenger_test", str(tmp_path / "legs"), buckets=8)
    few = spark.createDataFrame([(3,), (3,), (5,), (None,)], "passenger_id int")
    found = passenger_table.histories(spark, "legs_by_passenger_test", few)
    holding = {r[0].split("/")[-1] for r in found.select(F.input_file_name()).collect()}
    files = {path: path.read_bytes() for path in (tmp_path / "legs").glob("*.parquet") if path.name not in holding}
    assert len(holding) <= 2 and len(files) >= 6
    for path in files:  # the other buckets are not even opened
        path.write_bytes(b"unreadable")
    assert sorted(r[0] for r in found.collect()) == [3, 3, 5, 5]
    for path, content in files.items():
        path.write_bytes(content)
    everyone = spark.range(200).selectExpr("cast(id as int) passenger_id")
    monkeypatch.setattr(passenger_table, "FEW", 10)
    with_all = passenger_table.histories(spark, "legs_by_passenger_test", everyone)
    assert with_all.count() == 199 * 3
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        with_all = passenger_table.histories(spark, "legs_by_passenger_test", everyone)
        plan = with_all._jdf.queryExecution().executedPlan().toString()
        # Only the ids move, once to drop repeated ones and once to the buckets at most.
        stored_side = plan.split("FileScan")[0].rsplit("ShuffledHashJoin", 1)[1]
        assert "Exchange" not in stored_side and with_all.count() == 199 * 3
    finally:
        spark.conf.unset(threshold)
    spark.sql("drop table legs_by_passenger_test")


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    # One passenger holds half of all legs.
    data = spark.range(200_000).selectExpr("if(id % 2 = 0, 1, cast(id as int)) passenger_id", "hash(id) flight_id")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        stored = passenger_table.write_by_passenger(data.repartition(20), "large_bucket_test", str(tmp_path / "legs"), buckets=4)
        files = stored.where("passenger_id = 1").select(F.input_file_name()).distinct().count()
        assert stored.count() == 200_000 and files > 1
    finally:
        spark.conf.unset(size)
        spark.sql("drop table if exists large_bucket_test")
