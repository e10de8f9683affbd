"""Batch jobs over a folder of raw Parquet tables.

Each job takes a Spark session and the folder holding ``flight_legs``,
``passengers`` and ``leg_arrivals`` (one ``<name>.parquet`` each), reads and
converts what it needs, and returns the result DataFrame. Jobs that must
store something (typed tables, quarantine, deduplicated arrivals) write
under the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import (
    activity,
    circles,
    cleaning,
    companions,
    exposure,
    groups,
    itineraries,
    matches,
    offers,
    quality,
    runs,
    seasons,
    traffic,
    travellers,
)
from flightdeck.plans import passenger_table, pipeline, reports
from flightdeck.plans import tables as stored
from flightdeck.session import kept_path, path_exists, scratch_path
from flightdeck.sources.tables import (
    ARRIVAL_TABLE,
    LEG_COLUMNS,
    LEG_TABLE,
    read_raw,
    reader,
    table_path,
    typed_legs,
)

# Parameters of the standard reports.
FREQUENT_FLYERS_K = 100
TOGETHER_MORE_THAN = 3
RANGE_MORE_THAN = 5
RANGE_START = "2017-01-01"
RANGE_END = "2017-02-01"
REPORT_YEAR = 2017
# Booking accounts that many people use.
SHARED_ACCOUNTS = (1000000001,)


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reader(spark, tables_dir)["legs"]


def legs_and_passengers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed legs and typed passengers of a folder of raw tables."""
    t = reader(spark, tables_dir)
    return t["legs"], t["passengers"]


# Ingest -------------------------------------------------------------------


def ingest_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight legs bound by column name, checked and converted to typed legs."""
    return _legs(spark, tables_dir)


def ingest_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw passengers bound by column name, checked, with the id converted to an integer."""
    return reader(spark, tables_dir)["passengers"]


def ingest_leg_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late leg deliveries bound by name despite their column order; receivedAt kept as received_at."""
    return reader(spark, tables_dir)["arrivals"]


def typed_legs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the converted legs as a typed Parquet table and return it read back.

    The table has one place for each folder of raw tables, so a rerun replaces it.
    """
    path = kept_path(spark, "typed_legs", tables_dir)
    return stored.write_typed_legs(_legs(spark, tables_dir), path)


def flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one clean row per flight, in one place for each folder of raw tables."""
    path = kept_path(spark, "flights", tables_dir)
    stored.write_table(traffic.flights_table(_legs(spark, tables_dir)), path)
    return stored.read_table(spark, path)


def legs_conversion_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every leg in a typed table and quarantine the raw rows with unconvertible ids or dates."""
    raw = read_raw(spark, table_path(tables_dir, LEG_TABLE))
    typed, rejects = quality.split_conversion(raw)
    base = scratch_path(spark, "legs_conversion")
    stored.write_table(typed, f"{base}/typed_legs")
    return stored.write_quarantine(rejects, f"{base}/quarantine")


def legs_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw leg column: rows, missing values, unconvertible values and distinct raw texts."""
    return quality.legs_profile(read_raw(spark, table_path(tables_dir, LEG_TABLE)))


def arrivals_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated deliveries to one row per leg with its first receipt and delivery count, stored as a table."""
    deduped = quality.arrivals_dedup(reader(spark, tables_dir)["arrivals"])
    path = scratch_path(spark, "arrivals_dedup")
    stored.write_table(deduped, path)
    return stored.read_table(spark, path)


def merge_leg_arrivals(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Add to the stored legs history the late deliveries that it lacks.

    ``table`` is the history to bring up to date. One that does not exist yet, and
    the fresh one used by default, starts with all of ``flight_legs``.
    """
    t = reader(spark, tables_dir)
    path = table or scratch_path(spark, "legs_history")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        stored.write_history(t["legs"], path)
    return stored.merge_arrivals(t["arrivals"], path)


def legs_by_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the legs by passenger and fetch the histories of those in the late deliveries."""
    t = reader(spark, tables_dir)
    path = kept_path(spark, "legs_by_passenger", tables_dir)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    passenger_table.write_by_passenger(t["legs"], table, path)
    return passenger_table.histories(spark, table, t["arrivals"])


def clean_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One repaired row per passenger and flight, from the export and the late deliveries.

    Writes it as a table, and the raw rows without a usable passenger or flight id to
    another. Both have one place for each folder of raw tables, so a rerun replaces them.
    """
    raws = [read_raw(spark, table_path(tables_dir, name)) for name in (LEG_TABLE, ARRIVAL_TABLE)]
    unusable = [
        typed_legs(raw.withColumn("raw", F.struct(*(F.col(f"`{name}`") for name in LEG_COLUMNS))))
        .where("passenger_id is null or flight_id is null")
        .select("raw.*")
        for raw in raws
    ]
    stored.write_quarantine(unusable[0].unionByName(unusable[1]), kept_path(spark, "unusable_legs", tables_dir))
    path = kept_path(spark, "clean_legs", tables_dir)
    stored.write_table(cleaning.clean_legs(all_legs(spark, tables_dir)), path)
    return stored.read_table(spark, path)


def arrival_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each late delivery beside the passenger's last leg of an earlier day."""
    t = reader(spark, tables_dir)
    return itineraries.last_earlier_legs(t["arrivals"], t["legs"])


# Activity -----------------------------------------------------------------


def flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs per month number, merging years: the first standard report."""
    return activity.legs_per_month(_legs(spark, tables_dir))


def flights_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs per calendar year."""
    return activity.legs_per_year(_legs(spark, tables_dir))


def flights_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs per day of the month, merging months and years."""
    return activity.legs_per_day_of_month(_legs(spark, tables_dir))


def flights_per_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs per calendar month with years kept apart."""
    return activity.legs_per_year_month(_legs(spark, tables_dir))


def flights_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The general bucket count, applied to the ISO weekday of the flight."""
    return activity.legs_per_weekday(_legs(spark, tables_dir))


def distinct_flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flights (not legs) per month number."""
    return activity.distinct_flights_per_month(_legs(spark, tables_dir))


def distinct_flights_per_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flights per month number as a HyperLogLog++ estimate (1% relative error), for very large histories."""
    return activity.distinct_flights_per_month(_legs(spark, tables_dir), relative_error=0.01)


def frequent_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 passengers with the most legs, with their names: the second standard report."""
    legs, passengers = legs_and_passengers(spark, tables_dir)
    return activity.frequent_flyers(legs, passengers, FREQUENT_FLYERS_K)


def frequent_flyers_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 passengers with the most legs from 2017-01-01 through 2017-02-01, with their names."""
    legs, passengers = legs_and_passengers(spark, tables_dir)
    return activity.frequent_flyers_in_range(
        legs, passengers, RANGE_START, RANGE_END, FREQUENT_FLYERS_K
    )


def frequent_flyers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month number, the ten passengers with the most legs, ranked."""
    return activity.frequent_flyers_per_month(_legs(spark, tables_dir), 10)


def unknown_passenger_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg passenger ids missing from the passenger table, with their leg counts."""
    legs, passengers = legs_and_passengers(spark, tables_dir)
    return activity.unknown_passengers(legs, passengers)


def passenger_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each passenger flew each route."""
    return traffic.passenger_routes(_legs(spark, tables_dir))


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs, flights and passengers by month, origin and destination, with all subtotals."""
    return traffic.traffic_report(_legs(spark, tables_dir))


def passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many passengers of each first month fly again in later months."""
    return traffic.passenger_retention(_legs(spark, tables_dir))


def peak_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country, the most passengers who stayed there at one time, and since when."""
    return itineraries.peak_visitors(clean_legs(spark, tables_dir))


def unusual_route_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per route and day, with those days marked that stand out from their season."""
    return seasons.unusual_route_days(traffic.flights_table(_legs(spark, tables_dir)))


def passengers_in_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many passengers flew in the 7, 30 and 90 days up to each day of 2017."""
    path = kept_path(spark, "daily_travellers", tables_dir)
    travellers.write_daily_travellers(_legs(spark, tables_dir), path)
    year = F.sequence(F.lit(f"{REPORT_YEAR}-01-01").cast("date"), F.lit(f"{REPORT_YEAR}-12-31").cast("date"))
    ranges = spark.range(1).select(F.explode(year).alias("last_day"))
    ranges = ranges.select("last_day", F.explode(F.array(*map(F.lit, (7, 30, 90)))).alias("days"))
    return travellers.passengers_in_ranges(spark, path, ranges)


# Runs ---------------------------------------------------------------------


def longest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger's longest run of distinct countries avoiding uk: the third standard report."""
    return runs.longest_run(_legs(spark, tables_dir), "uk")


def longest_run_avoiding_fr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger's longest run of distinct countries avoiding fr instead of uk."""
    return runs.longest_run(_legs(spark, tables_dir), "fr")


def longest_run_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 passengers with the longest uk-free run, with their names."""
    legs, passengers = legs_and_passengers(spark, tables_dir)
    return runs.longest_run_leaders(legs, passengers, FREQUENT_FLYERS_K, "uk")


def passenger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile per passenger: legs, distinct flights, first and last day, countries, longest run."""
    return runs.passenger_summary(_legs(spark, tables_dir), "uk")


# Companions -----------------------------------------------------------------


def flights_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing more than three flights: the fourth standard report."""
    return companions.flights_together(_legs(spark, tables_dir), TOGETHER_MORE_THAN)


def flights_together_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing more than five flights from 2017-01-01 through 2017-02-01, with first and last shared day."""
    return companions.flights_together_in_range(
        _legs(spark, tables_dir), RANGE_MORE_THAN, RANGE_START, RANGE_END
    )


def co_travel_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair sharing at least one flight, weighted by shared flights."""
    return companions.co_travel_graph(_legs(spark, tables_dir))


def flights_together_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sharing more than three flights, with both passengers' names."""
    legs, passengers = legs_and_passengers(spark, tables_dir)
    return companions.with_pair_names(
        companions.flights_together(legs, TOGETHER_MORE_THAN), passengers
    )


def flights_together_named_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs of :func:`flights_together_in_range` with both passengers' names."""
    _, passengers = legs_and_passengers(spark, tables_dir)
    return companions.with_pair_names(flights_together_in_range(spark, tables_dir), passengers)


def flights_together_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of 2017, pairs sharing more than five flights that month."""
    return companions.flights_together_per_month(
        _legs(spark, tables_dir), RANGE_MORE_THAN, REPORT_YEAR
    )


def frequent_flyer_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the 100 most frequent flyers, the passengers sharing more than three flights with them."""
    return companions.frequent_flyer_companions(
        _legs(spark, tables_dir), TOGETHER_MORE_THAN, FREQUENT_FLYERS_K
    )


def co_traveller_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, how many different people shared a flight with them, and their flights."""
    return companions.co_traveller_counts(_legs(spark, tables_dir))


def companion_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of passengers linked through chains of pairs sharing more than three flights."""
    pairs = companions.flights_together(_legs(spark, tables_dir), TOGETHER_MORE_THAN)
    return groups.companion_groups(pairs)


def central_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each passenger is among those who share more than three flights."""
    return circles.central_passengers(flights_together(spark, tables_dir))


def travel_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each passenger's companions also fly with each other."""
    return circles.travel_circles(flights_together(spark, tables_dir))


def exposure_tracing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who may have been exposed to an outbreak in fr through chains of shared flights, and when."""
    return exposure.exposed_passengers(_legs(spark, tables_dir), "fr", SHARED_ACCOUNTS)


def destination_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three countries for each passenger to fly to next, from where similar passengers fly."""
    return offers.destination_offers(_legs(spark, tables_dir), 3)


# Quality ------------------------------------------------------------------


def duplicate_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger and flight combinations recorded on more than one leg row."""
    return quality.duplicate_legs(_legs(spark, tables_dir))


def duplicate_passenger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger ids on more than one passengers row, which multiply joined report rows."""
    return quality.duplicate_passenger_ids(reader(spark, tables_dir)["passengers"])


def passenger_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers who may be registered under several ids."""
    return matches.passenger_matches(reader(spark, tables_dir)["passengers"])


def flight_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose legs disagree on the day or the route."""
    return quality.flight_date_conflicts(_legs(spark, tables_dir))


def all_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of flight_legs plus every row of leg_arrivals, typed and bound by name."""
    t = reader(spark, tables_dir)
    arrivals = typed_legs(read_raw(spark, table_path(tables_dir, ARRIVAL_TABLE)), ARRIVAL_TABLE)
    return stored.leg_union(t["legs"], arrivals)


# Saved reports --------------------------------------------------------------


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the frequent-flyer report as text and return it read back by header name."""
    spec = pipeline.standard_reports()[1]
    legs, passengers = legs_and_passengers(spark, tables_dir)
    path = scratch_path(spark, "report_roundtrip")
    reports.write_report(spec.build(legs, passengers), path, spec.headers, spec.order_by)
    return reports.read_report(spark, path, spec.schema, spec.headers)


def report_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request the monthly report twice into one folder; the second request reads the saved rows."""
    spec = pipeline.standard_reports()[0]
    legs = _legs(spark, tables_dir)
    path = scratch_path(spark, "report_reuse")
    for _ in range(2):
        served = reports.materialize(
            spark, path, lambda: spec.build(legs, None), spec.params, spec.schema, spec.headers, spec.order_by
        )
    return served


def flight_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five standard reports; one row per report with its row count.

    Reports that ``out_dir`` already holds are reused. By default it is a fresh folder.
    """
    legs, passengers = legs_and_passengers(spark, tables_dir)
    return pipeline.run_reports(legs, passengers, out_dir or scratch_path(spark, "flight_reports"))


def flight_reports_with_arrivals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The standard reports over the legs and their late deliveries.

    Reports that ``out_dir`` already holds are stale and replaced. By default it is a fresh folder.
    """
    _, passengers = legs_and_passengers(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "flight_reports")
    return pipeline.run_reports(all_legs(spark, tables_dir), passengers, out_dir, refresh=True)


__all__ = [name for name in dir() if not name.startswith("_") and name != "F"]
