"""The command line runs a job and the standard reports."""

import os

from flightdeck.__main__ import main


def test_job_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "months")
    assert main(["job", "flights_per_month", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("month").distinct().count()


def test_reports_saved_then_reused(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    args = [
        "reports",
        "--legs", os.path.join(small_dir, "flight_legs.parquet"),
        "--passengers", os.path.join(small_dir, "passengers.parquet"),
        "--out", out,
    ]
    assert main(args) == 0
    first = {name: os.path.getmtime(os.path.join(out, name)) for name in os.listdir(out)}
    assert main(args) == 0
    second = {name: os.path.getmtime(os.path.join(out, name)) for name in os.listdir(out)}
    assert len(first) == 10 and first == second
