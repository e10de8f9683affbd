"""Operators against brute-force Python versions on random small tables with odd rows."""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import companions, groups
from flightdeck.session import Scratch
from flightdeck.sources.tables import LEGS_SCHEMA

import datetime as dt

COUNTRIES = ["uk", "fr", "de", "UK", " uk", None, "pl", "se"]


def random_legs(seed, n=400, people=25, flights=40):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append(
            (
                rnd.choice([None] + list(range(1, people))),
                rnd.choice([None] + list(range(1, flights))),
                rnd.choice(COUNTRIES),
                rnd.choice(COUNTRIES),
                rnd.choice([None, *[dt.date(2017, 1, 1) + dt.timedelta(days=d) for d in range(12)]]),
            )
        )
    rows += rows[: n // 10]  # exact repeats
    rnd.shuffle(rows)
    return rows


def brute_longest_run(rows, avoid):
    by_person = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            by_person[r[0]].append(r)
    key = lambda r: tuple((v is not None, v) for v in (r[4], r[1], r[2], r[3]))
    out = {}
    for pid, legs in by_person.items():
        best, seen = 0, set()
        for _, _, o, d, _ in sorted(legs, key=key):
            if o == avoid or d == avoid:
                seen = set()
                continue
            seen |= {c for c in (o, d) if c is not None}
            best = max(best, len(seen))
        out[pid] = best
    return out


def brute_pairs(rows, more_than):
    manifests = defaultdict(set)
    for pid, fid, *_ in rows:
        if pid is not None and fid is not None:
            manifests[fid].add(pid)
    counts = Counter()
    for people in manifests.values():
        for a, b in itertools.combinations(sorted(people), 2):
            counts[(a, b)] += 1
    return {pair: n for pair, n in counts.items() if n > more_than}


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("block_size", [2, 3, 512])
@pytest.mark.parametrize("more_than", [0, 1, 3])
def test_pairs_equal_brute_force(spark, seed, block_size, more_than):
    rows = random_legs(seed, n=600, people=30, flights=15)
    df = spark.createDataFrame(rows, LEGS_SCHEMA)
    got = {
        (r.passenger1_id, r.passenger2_id): r.flights_together
        for r in companions.flights_together(df, more_than, block_size=block_size).collect()
    }
    assert got == brute_pairs(rows, more_than)


def test_pruning_changes_nothing(spark):
    rows = random_legs(6, n=600, people=30, flights=15)
    df = spark.createDataFrame(rows, LEGS_SCHEMA)
    pruned = companions.flights_together(df, 2, prune=True)
    full = companions.flights_together(df, 2, prune=False)
    assert sorted(pruned.collect()) == sorted(full.collect())


def test_range_over_everything_equals_pairs(spark):
    rows = [r for r in random_legs(7, n=500, people=20, flights=20) if r[4] is not None]
    df = spark.createDataFrame(rows, LEGS_SCHEMA)
    ranged = companions.flights_together_in_range(df, 1, "2000-01-01", "2100-01-01")
    plain = companions.flights_together(df, 1)
    assert sorted(r[:3] for r in ranged.collect()) == sorted(map(tuple, plain.collect()))


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    return {v: (min(m), len(m)) for m in members.values() for v in m}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    # A long chain plus random edges, so labels must travel far.
    edges = [(i, i + 1) for i in range(100, 160)]
    edges += [(rnd.randrange(1, 90), rnd.randrange(1, 90)) for _ in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(
        [(a, b, 4) for a, b in edges], "passenger1_id int, passenger2_id int, flights_together long"
    )
    want = brute_components(edges)
    got = {r.passenger_id: (r.group_id, r.group_size) for r in groups.companion_groups(df).collect()}
    assert got == want


def test_components_of_a_large_star_and_a_long_chain(spark):
    chain = random.Random(5).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((5000, n) for n in range(5001, 9000)), (7, 7), (None, 3)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = dict(map(tuple, groups.connected_components(df).collect()))
    assert got == {n: 0 for n in range(400)} | {n: 5000 for n in range(5000, 9000)}


def test_pair_packing_round_trip_and_order(spark):
    from pyspark.sql import functions as F

    ids = [-(2**31), -5, -1, 0, 1, 7, 2**31 - 1]
    pairs = [(a, b) for a in ids for b in ids if a < b]
    df = spark.createDataFrame(pairs, "a int, b int").select(
        "a", "b", companions.pack_pair(F.col("a"), F.col("b")).alias("k")
    )
    first, second = companions.unpack_pair(F.col("k"))
    back = df.select("a", "b", "k", first.alias("x"), second.alias("y")).collect()
    assert all((r.a, r.b) == (r.x, r.y) for r in back)
    assert [(r.a, r.b) for r in sorted(back, key=lambda r: r.k)] == sorted(pairs)


def outermost_shuffle(df):
    """The columns by which the last shuffle of a plan deals its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"#\d+", "", re.search(r"hashpartitioning\((.*?), \d+\)", plan)[1])


def test_pairs_are_counted_where_they_are_made(spark):
    df = spark.createDataFrame(random_legs(7), LEGS_SCHEMA)
    assert outermost_shuffle(companions.co_travel_graph(df)) == "passenger_id"


def test_pairs_of_a_month_are_counted_where_they_are_made(spark):
    df = spark.createDataFrame(random_legs(7), LEGS_SCHEMA)
    assert outermost_shuffle(companions.flights_together_per_month(df, 1, 2017)) == "month, passenger_id"


@pytest.mark.parametrize("block_size", [2, 512])
def test_companions_of_frequent_flyers_equal_brute_force(spark, block_size):
    rows = random_legs(9, n=600, people=30, flights=15)
    df = spark.createDataFrame(rows, LEGS_SCHEMA)
    counts = Counter(r[0] for r in rows if r[0] is not None and r[1] is not None)
    flyers = {p for p, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]}
    pairs = brute_pairs(rows, 1)
    want = set()
    for (a, b), n in pairs.items():
        if a in flyers:
            want.add((a, b, n))
        if b in flyers:
            want.add((b, a, n))
    got = companions.frequent_flyer_companions(df, 1, k=5, block_size=block_size).collect()
    assert set(map(tuple, got)) == want



@pytest.mark.parametrize("block_size", [2, 512])
def test_co_traveller_counts_equal_brute_force(spark, block_size):
    rnd = random.Random(8)
    legs = [(rnd.randrange(30), rnd.randrange(40)) for _ in range(150)] + [(99, 99)]
    on_flight = {f: {p for p, g in legs if g == f} for _, f in legs}
    want = {}
    for p in {p for p, _ in legs}:
        flights = {f for q, f in legs if q == p}
        want[p] = (len(set().union(*(on_flight[f] for f in flights)) - {p}), len(flights))
    df = spark.createDataFrame(legs, "passenger_id int, flight_id int")
    got = companions.co_traveller_counts(df, block_size=block_size).collect()
    assert {r.passenger_id: (r.co_travellers, r.flights) for r in got} == want


@pytest.mark.parametrize("block_size", [3, 512])
@pytest.mark.parametrize("more_than", [1, 3])
def test_pairs_counted_in_shares_equal_brute_force(spark, block_size, more_than):
    rows = random_legs(10, n=600, people=30, flights=15)
    df = spark.createDataFrame(rows, LEGS_SCHEMA)
    pairs = companions.flights_together(df, more_than, block_size=block_size, pairs_at_once=1)
    assert len(set(map(os.path.dirname, pairs.inputFiles()))) == 1  # stored, not made when they are read
    assert {(r.passenger1_id, r.passenger2_id): r.flights_together for r in pairs.collect()} == brute_pairs(rows, more_than)


def test_range_pairs_counted_in_shares_are_the_same(spark):
    df = spark.createDataFrame(random_legs(11, n=600, people=30, flights=15), LEGS_SCHEMA)
    whole = companions.flights_together_in_range(df, 1, "2017-01-01", "2017-12-31")
    shares = companions.flights_together_in_range(df, 1, "2017-01-01", "2017-12-31", pairs_at_once=1)
    assert whole.count() and sorted(whole.collect()) == sorted(shares.collect())


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in str(disk.getAllFiles().mkString("\n")).splitlines() if "/shuffle_" in name}

    before = shuffle_files()
    Scratch(spark, "test").store(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffle_files() <= before
