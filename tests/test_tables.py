"""Typed and quarantine tables: written once, replaced on rerun, rows kept."""

from flightdeck.operators import quality
from flightdeck.plans import tables

RAW = "passengerId string, flightId string, `from` string, `to` string, `date` string"


def test_typed_table_replaced_on_rerun(spark, tmp_path):
    from helpers import legs

    df = legs(spark, "1+2 1 de pl 2017-01-02", "1 - pl de -")
    path = str(tmp_path / "typed")
    tables.write_typed_legs(df, path)
    again = tables.write_typed_legs(df, path)
    assert sorted(again.collect(), key=str) == sorted(df.collect(), key=str)


def test_larger_tables_are_sorted_by_more_tasks(spark, tmp_path):
    df = spark.range(200_000).selectExpr("cast(id as int) passenger_id", "hash(id) flight_id")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        tables.write_table(df, str(tmp_path / "sorted"), sort_by=("flight_id",))
    finally:
        spark.conf.unset(size)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list((tmp_path / "sorted").glob("*.parquet"))) > parts


def test_rejects_quarantined_and_all_rows_typed(spark, tmp_path):
    # Made-up dirty rows for the test.
    raw = spark.createDataFrame(
        [
            ("1", "2", "uk", "fr", "2017-01-01"),
            ("x", " 3 ", "uk", "fr", "07/05/2017"),
            ("", None, "uk", "fr", " "),
            ("1.5", "99999999999", None, "", "2017-02-30"),
        ],
        RAW,
    )
    typed, rejects = quality.split_conversion(raw)
    assert typed.count() == 4
    stored = tables.write_quarantine(rejects, str(tmp_path / "quarantine"))
    got = sorted((r.passengerId, list(r.bad_columns)) for r in stored.collect())
    assert got == [("1.5", ["passengerId", "flightId", "date"]), ("x", ["passengerId", "date"])]


def test_arrivals_dedup_keeps_first_receipt(spark):
    import datetime as dt

    rows = [
        (1, 2, "a", "b", dt.date(2017, 1, 1), dt.datetime(2017, 1, 3)),
        (1, 2, "a", "b", dt.date(2017, 1, 1), dt.datetime(2017, 1, 2)),
        (1, 2, "a", "b", dt.date(2017, 1, 1), None),
        (None, 2, None, "b", None, None),
        (None, 2, None, "b", None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "passenger_id int, flight_id int, origin string, destination string, "
        "flight_date date, received_at timestamp_ntz",
    )
    got = sorted(map(tuple, quality.arrivals_dedup(df).collect()), key=str)
    assert got == sorted(
        [
            (1, 2, "a", "b", dt.date(2017, 1, 1), dt.datetime(2017, 1, 2), 3),
            (None, 2, None, "b", None, None, 2),
        ],
        key=str,
    )
