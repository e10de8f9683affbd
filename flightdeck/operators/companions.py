"""Passengers who travel together.

Two different passengers share a flight when each has a leg with that
flight id; repeated legs count once and legs with a null passenger or flight
id are ignored. Pairs are unordered and reported with the smaller id first.

Pairs outnumber legs by far, so they are never shuffled as rows. Each passenger of
a flight is joined with its manifest, one row, and is sent the list of those after them.
All lists of a passenger meet in one task, which sorts them into one and so finds those
met often enough.
Passengers are ordered by their number of flights: an account that is on nearly
every flight comes last and is counted with the others, not in a task of its own.
A very large manifest is hashed into ``ceil(seats / block_size)`` blocks, with one
row for every two of them, so no row holds more than about two blocks.

The lists take far more room than the legs. Of a large table they are therefore made for
one share of the passengers after the other, and only the pairs counted in a share stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.activity import in_date_range, legs_per_passenger, top_passengers
from flightdeck.session import Scratch, shuffle_parallelism

DEFAULT_BLOCK_SIZE = 512
# Pairs that one task sends as lists, and pairs that one task counts in memory.
PAIRS_SENT = 32_000_000
PAIRS_COUNTED = 3_000_000
# Pairs that all tasks together send before they are counted: so many, or so many for each seat.
PAIRS_AT_ONCE = 200_000_000
PAIRS_PER_SEAT = 5

PAIR_COLUMNS = ("passenger1_id", "passenger2_id", "flights_together")


def pack_pair(smaller: Column, larger: Column) -> Column:
    """One bigint holding an ordered id pair: high word the smaller id, low word the larger.

    One long sorts and shuffles faster than two ints; the order of the packed
    values is the order of the pairs.
    """
    # The low word is the larger id offset into 0 .. 2**32 - 1; OR-ing it in
    # (rather than adding) keeps the optimizer from reordering into an overflow.
    low = larger.cast("long") + F.lit(2**31)
    return F.shiftleft(smaller.cast("long"), 32).bitwiseOR(low)


def unpack_pair(pair: Column) -> tuple[Column, Column]:
    """The (smaller, larger) ids of a packed pair."""
    return (
        F.shiftright(pair, 32).cast("int"),
        (pair.bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(2**31)).cast("int"),
    )


def seats(legs: DataFrame, group: dict[str, Column] | None = None, with_day: bool = False) -> DataFrame:
    """One row per (group..., flight_id, passenger_id), both ids non-null.

    With ``with_day`` each seat carries ``seat_day``, the smallest flight_date
    of that passenger's legs on the flight (within the group).
    """
    group = group or {}
    known = legs.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
    keys = [expr.alias(name) for name, expr in group.items()] + [
        F.col("flight_id"),
        F.col("passenger_id"),
    ]
    if with_day:
        return known.groupBy(*keys).agg(F.min("flight_date").alias("seat_day"))
    return known.select(*keys).distinct()


def _block_counts(
    seat_rows: DataFrame, event: Sequence[str], block_size: int, *values: Column
) -> DataFrame:
    """Per event, ``blocks`` (its seat count divided by ``block_size``, rounded up) and ``values``."""
    return seat_rows.groupBy(*event).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("blocks"), *values
    )


def _place_in_blocks(seat_rows: DataFrame, counts: DataFrame | None, event: Sequence[str]) -> DataFrame:
    """Add ``blocks`` (per event, 1 without ``counts``) and ``block`` (per seat, a hash of the passenger) to the seats."""
    placed = seat_rows.withColumn("blocks", F.lit(1)) if counts is None else seat_rows.join(counts, list(event))
    return placed.withColumn(
        "block", F.pmod(F.xxhash64("passenger_id"), F.col("blocks")).cast("int")
    )


def meetings(
    focus: DataFrame,
    seat_rows: DataFrame,
    focus_name: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """(flight_id, <focus_name>, passenger_id) for every focus seat and every other seat on its flight.

    ``focus`` holds (flight_id, passenger_id) seats of the passengers of
    interest (top flyers, passengers of a new batch), ``seat_rows`` all
    seats. The other seats of a flight are hashed over its blocks and each
    focus seat is repeated once per block, so a join key holds about
    ``block_size`` of a flight's seats, however large the manifest.
    """
    counts = _block_counts(seat_rows, ["flight_id"], block_size)
    placed = _place_in_blocks(seat_rows, counts, ["flight_id"])
    mine = focus.select("flight_id", F.col("passenger_id").alias(focus_name)).join(
        counts, "flight_id"
    ).select(
        "flight_id",
        focus_name,
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    others = placed.select("flight_id", "block", "passenger_id")
    parts = shuffle_parallelism(seat_rows.sparkSession)
    keys = ["flight_id", "block"]
    return (
        mine.repartition(parts, *keys)
        .join(others.repartition(parts, *keys), keys)
        .where(F.col("passenger_id") != F.col(focus_name))
        .select("flight_id", focus_name, "passenger_id")
    )


def _members(seat_rows: DataFrame, group: Sequence[str], more_than: int, counts: DataFrame | None) -> DataFrame:
    """The seats by flight and two of its blocks: group..., flight_id, ``lo``, ``hi``, ``block`` and ``member``.

    A member is the number of flights and the passenger in one bigint, which sorts by both. ``lo`` and ``hi`` are equal for one block with itself. Without ``counts`` (see
    :func:`_block_counts`) every flight is one block. Passengers on at most ``more_than``
    flights are left out, as they cannot share more with anyone.
    """
    event = [*group, "flight_id"]
    flights = seat_rows.groupBy(*group, "passenger_id").agg(F.count(F.lit(1)).cast("int").alias("flights"))
    placed = seat_rows.join(flights.where(F.col("flights") > more_than), [*group, "passenger_id"])
    placed = _place_in_blocks(placed, counts, event).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    lo, hi = F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")
    member = pack_pair(F.col("flights"), F.col("passenger_id")).alias("member")
    carry = [name for name in placed.columns if name == "flight_day"]
    return placed.select(*event, lo, hi, "block", member, *carry)


def passenger_of(member: Column) -> Column:
    """The passenger of a member, which :func:`pack_pair` made of a number to sort by and the id."""
    # No id is null here. Where Spark knows that, it sorts and slices plain integers.
    return F.coalesce(unpack_pair(member)[1], F.lit(0))


def _manifests(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``: ``ids`` in the order of the members, and ``lower``, those in the lower of two blocks."""
    in_lower = F.when((F.col("lo") < F.col("hi")) & (F.col("block") == F.col("lo")), F.col("member"))
    return members.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list("member")), passenger_of).alias("ids"),
        F.transform(F.collect_list(in_lower), passenger_of).alias("lower"),
    )


def _companies(members: DataFrame, manifests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each of the ``members``, the list ``others`` of those after them on the flight.

    Members come in the order of their number of flights. Of two blocks of a large flight,
    the others are only those in the other block.
    """
    after = F.slice("ids", F.array_position("ids", F.col("passenger_id")).cast("int") + 1, F.size("ids"))
    others = (
        F.when(F.col("lo") == F.col("hi"), after)
        .when(F.col("block") == F.col("lo"), F.array_except(after, "lower"))
        .otherwise(F.array_intersect(after, "lower"))
    )
    joined = members.join(manifests, keys).withColumn("passenger_id", passenger_of(F.col("member")))
    return joined.withColumn("others", others)


def _company_lists(
    legs: DataFrame,
    scratch: Scratch,
    group: dict[str, Column],
    more_than: int,
    with_days: bool,
    block_size: int,
    pairs_at_once: int | None = None,
) -> list[DataFrame]:
    """For each passenger and flight (per group) the list ``others`` of those who come after them.

    Every two passengers of a flight meet in one list. Passengers on at most ``more_than``
    flights are left out. With ``with_days`` there is a ``flight_day``. There is one table for
    each share of the passengers, a single one unless there are more than ``pairs_at_once`` pairs.
    """
    names, least = list(group), shuffle_parallelism(legs.sparkSession)
    carry = ["flight_day"] if with_days else []
    seat_rows = scratch.store(seats(legs, group, with_day=with_days), "seats")
    n = F.col("seats")
    flights = seat_rows.groupBy(*names, "flight_id").agg(F.count(F.lit(1)).alias("seats"))
    flights = scratch.store(flights, "flights")
    largest, pairs, total = flights.agg(F.max(n), F.sum(n * (n - 1) / 2), F.sum(n)).first()
    pairs, counts = pairs or 0, None
    if with_days or (largest or 0) > block_size:
        day = [F.min("seat_day").alias(name) for name in carry]
        counts = _block_counts(seat_rows, [*names, "flight_id"], block_size, *day)
    shares = 1 if pairs_at_once is None else ceil(pairs / max(pairs_at_once, PAIRS_PER_SEAT * (total or 0), 1)) or 1

    keys = [*names, "flight_id", "lo", "hi"]
    members = _members(seat_rows, names, more_than, counts)
    members = members.repartition(max(least, int(pairs / PAIRS_SENT)), *keys)
    if shares > 1:
        members = scratch.store(members, "members")
        scratch.remove("seats")
        manifests = scratch.store(_manifests(members, keys), "manifests")
    else:
        manifests = _manifests(members, keys)
    share = F.pmod(F.xxhash64("member"), F.lit(shares))
    # All flights of a passenger meet in one task, so the pairs are counted where they are made.
    return [
        _companies(members if shares == 1 else members.where(share == i), manifests, keys)
        .select(*names, *carry, "passenger_id", "others")
        .repartition(max(least, int(pairs / shares / PAIRS_COUNTED)), *names, "passenger_id")
        for i in range(shares)
    ]


def _counted(companies: DataFrame, names: Sequence[str], more_than: int, with_days: bool) -> DataFrame:
    """Columns group..., passenger_id, other and flights_together (with days: first_date, last_date), above ``more_than``."""
    together = F.count(F.lit(1))
    if with_days:
        met = companies.withColumn("other", F.explode("others"))
        aggs = [together.alias("flights_together")]
        aggs += [F.min("flight_day").alias("first_date"), F.max("flight_day").alias("last_date")]
    else:
        # Once sorted, someone met more than ``more_than`` times stands again that many places on,
        # so the many pairs below the threshold go before anything is grouped.
        lists = F.sort_array(F.flatten(F.collect_list("others"))).alias("met")
        met = companies.groupBy(*names, "passenger_id").agg(lists)
        met = met.select("*", F.posexplode("met").alias("place", "other"))
        met = met.where(F.get("met", F.col("place") + more_than) == F.col("other"))
        aggs = [(together + more_than).alias("flights_together")]
    return met.groupBy(*names, "passenger_id", "other").agg(*aggs).where(F.col("flights_together") > more_than)


def shared_flights(
    legs: DataFrame,
    more_than: int = 0,
    group: dict[str, Column] | None = None,
    with_days: bool = False,
    prune: bool = True,
    block_size: int = DEFAULT_BLOCK_SIZE,
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Count distinct shared flights per unordered pair (per group), keeping counts above ``more_than``.

    ``prune`` first drops passengers with too few flights to reach the
    threshold, which changes no count above it.

    Where more than ``pairs_at_once`` pairs meet on flights, the pairs above the threshold are
    stored share by share. Without a threshold all pairs are wanted and are not stored here.

    Columns: group..., passenger1_id, passenger2_id, flights_together and,
    with ``with_days``, first_date and last_date: the smallest and largest
    flight day of the shared flights, a flight's day being the smallest date
    among its legs in the group.
    """
    group = group or {}
    names = list(group)
    scratch = Scratch(legs.sparkSession, "shared-flights")
    lists = _company_lists(
        legs, scratch, group, more_than if prune else 0, with_days, block_size, pairs_at_once if more_than > 0 else None
    )
    shares = [_counted(companies, names, more_than, with_days) for companies in lists]
    pairs = shares[0]
    if len(shares) > 1:
        for share in shares:
            # Sorted ids take half the room.
            pairs = scratch.store(share.sortWithinPartitions(*names, "passenger_id", "other"), "pairs", mode="append")
        scratch.remove("members")
        scratch.remove("manifests")
    return pairs.select(
        *names,
        F.least("passenger_id", "other").alias("passenger1_id"),
        F.greatest("passenger_id", "other").alias("passenger2_id"),
        "flights_together",
        *(["first_date", "last_date"] if with_days else []),
    )


def flights_together(legs: DataFrame, more_than: int = 3, **options) -> DataFrame:
    """Pairs sharing more than ``more_than`` distinct flights (strictly)."""
    return shared_flights(legs, more_than, **options)


def co_travel_graph(legs: DataFrame, **options) -> DataFrame:
    """Every pair sharing at least one flight, weighted by its shared flights."""
    return shared_flights(legs, 0, **options)


def flights_together_in_range(
    legs: DataFrame, more_than: int, start: str, end: str, **options
) -> DataFrame:
    """Pairs sharing more than ``more_than`` flights among legs dated ``start``..``end`` inclusive.

    first_date and last_date are the first and last shared flight days, not
    the range bounds.
    """
    return shared_flights(
        in_date_range(legs, start, end), more_than, with_days=True, **options
    )


def flights_together_per_month(
    legs: DataFrame, more_than: int, year: int, **options
) -> DataFrame:
    """For each month of ``year``, pairs sharing more than ``more_than`` flights that month.

    A flight with legs in two months is a flight of each month, dated by
    that month's smallest day.
    """
    in_year = legs.where(F.year("flight_date") == year)
    return shared_flights(
        in_year,
        more_than,
        group={"month": F.month("flight_date")},
        with_days=True,
        **options,
    ).select(
        "month", "passenger1_id", "passenger2_id", "flights_together", "first_date", "last_date"
    )


def with_pair_names(pairs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Attach both passengers' names; repeated ids multiply rows, absent ids drop the pair."""
    names = passengers.where(F.col("passenger_id").isNotNull()).select(
        "passenger_id", "first_name", "last_name"
    )
    first = names.select(
        F.col("passenger_id").alias("passenger1_id"),
        F.col("first_name").alias("first_name1"),
        F.col("last_name").alias("last_name1"),
    )
    second = names.select(
        F.col("passenger_id").alias("passenger2_id"),
        F.col("first_name").alias("first_name2"),
        F.col("last_name").alias("last_name2"),
    )
    return pairs.join(first, "passenger1_id").join(second, "passenger2_id").select(
        *pairs.columns,
        "first_name1",
        "last_name1",
        "first_name2",
        "last_name2",
    )


def frequent_flyer_companions(
    legs: DataFrame, more_than: int = 3, k: int = 100, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """For each of the ``k`` most frequent flyers, passengers sharing more than ``more_than`` flights.

    Only pairs touching a flyer are built: the flyers' seats (a broadcast
    semi-join against the bounded top-k) meet every other seat of their
    flights (see :func:`meetings`). When both are flyers, both orientations
    appear.
    """
    flyers = top_passengers(legs_per_passenger(legs), "num_flights", k).select(
        F.col("passenger_id").alias("flyer_id")
    )
    seat_rows = seats(legs)
    flyer_seats = seat_rows.join(
        F.broadcast(flyers), F.col("passenger_id") == F.col("flyer_id"), "left_semi"
    )
    return (
        meetings(flyer_seats, seat_rows, "flyer_id", block_size)
        .groupBy("flyer_id", F.col("passenger_id").alias("companion_id"))
        .agg(F.count(F.lit(1)).alias("flights_together"))
        .where(F.col("flights_together") > more_than)
    )


def co_traveller_counts(legs: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per passenger with a flight: distinct co-travellers and distinct flights.

    Columns: passenger_id, co_travellers (0 for those always alone), flights.
    """
    scratch = Scratch(legs.sparkSession, "co-travellers")
    [companies] = _company_lists(legs, scratch, {}, 0, False, block_size)
    met = F.array_distinct(F.flatten(F.collect_list("others"))).alias("met")
    lists = companies.groupBy("passenger_id").agg(met)
    # Each one met counts the passenger once, who stands at the end and counts all of them.
    ends = lists.select("*", F.explode(F.array_append("met", F.col("passenger_id"))).alias("end"))
    seen = F.when(F.col("end") == F.col("passenger_id"), F.size("met")).otherwise(1)
    degree = ends.groupBy(F.col("end").alias("passenger_id")).agg(F.sum(seen).alias("co_travellers"))
    flights = seats(legs).groupBy("passenger_id").agg(F.count(F.lit(1)).alias("flights"))
    return flights.join(degree, "passenger_id", "left").select(
        "passenger_id",
        F.coalesce("co_travellers", F.lit(0).cast("long")).alias("co_travellers"),
        "flights",
    )
