"""Every job with reference SQL equals DuckDB's result, on the regular and the odd tables."""

import os

import pytest
from compare import diff
from helpers import data_root

from flightdeck import jobs, reference_sql

# Reference SQL name -> job computing it, where the names differ.
JOB_FOR = {
    "longest_run_avoiding": "longest_run_avoiding_fr",
    "report_roundtrip": "report_roundtrip",
}
EXTRA = [("report_roundtrip", "frequent_flyers"), ("report_reuse", "flights_per_month"),
         ("typed_legs_table", "ingest_legs")]


def folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    for path in folders():
        if os.path.basename(path) == request.param:
            return path
    pytest.skip(f"no {request.param} tables")


@pytest.mark.parametrize("job, sql", EXTRA)
def test_stored_results_match_reference(spark, tables_dir, job, sql):
    df = getattr(jobs, job)(spark, tables_dir)
    assert diff(df, reference_sql.load(sql), tables_dir) == ""


def test_approximate_distinct_within_bound(spark, tables_dir):
    approx = {r.month: r.num_flights for r in jobs.distinct_flights_per_month_approx(spark, tables_dir).collect()}
    exact = {r.month: r.num_flights for r in jobs.distinct_flights_per_month(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_companion_groups_against_union_find(spark, tables_dir):
    from test_properties import brute_components

    pairs = [(r.passenger1_id, r.passenger2_id) for r in jobs.flights_together(spark, tables_dir).collect()]
    got = {r.passenger_id: (r.group_id, r.group_size) for r in jobs.companion_groups(spark, tables_dir).collect()}
    assert got == brute_components(pairs)
