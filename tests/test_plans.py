"""Plan checks: everything stays in the JVM, no Cartesian products, top-k is broadcast."""

import pytest

from flightdeck import jobs
from flightdeck.streaming import alerts

PLAN_JOBS = [
    "flights_per_month",
    "frequent_flyers",
    "frequent_flyers_per_month",
    "longest_run",
    "passenger_summary",
    "flights_together",
    "flights_together_in_range",
    "co_traveller_counts",
    "frequent_flyer_companions",
    "duplicate_legs",
    "flight_date_conflicts",
    "legs_profile",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_frequent_flyers_broadcasts_the_top_k(spark, small_dir):
    plan = plan_text(jobs.frequent_flyers(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.flights_per_month(spark, small_dir)
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "passengerId" not in scan and "flightId" in scan and "date" in scan


def test_top_per_month_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(jobs.frequent_flyers_per_month(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_longest_run_never_windows_legs_by_passenger_alone(spark, small_dir):
    import re

    plan = plan_text(jobs.longest_run(spark, small_dir))
    specs = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert specs
    for spec in specs:
        items = [item.strip() for item in spec.split(",")]
        keys = [re.sub(r"#\w+$", "", i) for i in items if " ASC" not in i and " DESC" not in i]
        order = [i.split("#")[0] for i in items if " ASC" in i or " DESC" in i]
        if keys == ["passenger_id"]:
            # The one window per passenger runs over the one-row-per-day table.
            assert order == ["day"]
        else:
            assert keys == ["passenger_id", "day"]


def test_pair_join_is_keyed_by_flight_and_blocks(spark, small_dir):
    import re

    plan = plan_text(jobs.flights_together(spark, small_dir))
    joins = re.findall(r"(?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[([^\]]*)\]", plan)
    keyed = [[k.split("#")[0].strip() for k in keys.split(",")] for keys in joins]
    assert ["flight_id", "lo", "hi"] in keyed


def test_rare_pairs_go_before_pairs_are_grouped(spark, small_dir):
    plan = plan_text(jobs.flights_together(spark, small_dir))
    assert any("Filter" in line and "place" in line and "+ 3" in line for line in plan.splitlines())


def test_busy_spans_do_not_repeat_each_leg_for_every_day(spark, small_dir):
    legs = jobs.ingest_legs(spark, small_dir).selectExpr(
        "passenger_id", "flight_id", "flight_date", "timestamp_ntz'2017-01-01' as known_at"
    )
    plan = plan_text(alerts.busy_since(legs))
    assert "sequence" not in plan and "RangeFrame" in plan


def test_longest_run_shuffles_legs_once_and_days_once(spark, small_dir):
    assert plan_text(jobs.longest_run(spark, small_dir)).count("Exchange hashpartitioning") == 2


def test_co_travellers_are_counted_without_a_table_of_pairs(spark, small_dir):
    assert "passenger1_id" not in plan_text(jobs.co_traveller_counts(spark, small_dir))
