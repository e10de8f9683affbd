"""Ingest: binding by name, schema contract and the text conversion rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck.sources.tables import SchemaError, read_raw, typed_legs, typed_passengers

RAW_LEG_COLUMNS = "passengerId string, flightId string, `from` string, `to` string, `date` string"


def raw_legs(spark, rows):
    return spark.createDataFrame(rows, RAW_LEG_COLUMNS)


# The raw texts below are made up for the test, dirty on purpose.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("7", 7),
        (" 7 ", 7),
        ("\t7", 7),
        ("+0007", 7),
        ("-12", -12),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        ("3000000000", None),
        ("99999999999999999999999", None),
        ("1.9", None),
        ("12.0", None),
        ("x", None),
        ("N/A", None),
        ("#REF!", None),
        ("", None),
        ("1 2", None),
        (None, None),
    ],
)
def test_id_rule(spark, text, expected):
    df = typed_legs(raw_legs(spark, [(text, text, "a", "b", "2017-01-01")]))
    assert df.select("passenger_id", "flight_id").first() == (expected, expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-05-07", "2017-05-07"),
        ("2017-5-7", "2017-05-07"),
        ("2017-05", "2017-05-01"),
        ("2017", "2017-01-01"),
        (" 2017-01-01", "2017-01-01"),
        ("2017-05-07 10:30", "2017-05-07"),
        ("2017-05 10:30", "2017-05-01"),
        (" 2017T10:30", "2017-01-01"),
        ("2017-02-30 10:30", None),
        ("2017-05-07T10:00:00", "2017-05-07"),
        ("2017-02-01 10:00", "2017-02-01"),
        ("2017-02-29", None),
        ("2017-02-30", None),
        ("07/05/2017", None),
        ("2017-05-07 junk", None),
        ("2017-05-07 25:00", None),
        ("", None),
        (None, None),
    ],
)
def test_date_rule(spark, text, expected):
    df = typed_legs(raw_legs(spark, [("1", "1", "a", "b", text)]))
    want = None if expected is None else dt.date.fromisoformat(expected)
    assert df.first().flight_date == want


def test_countries_kept_as_stored_empty_is_null(spark):
    df = typed_legs(raw_legs(spark, [("1", "1", " Uk\t", "", "2017-01-01")]))
    assert df.select("origin", "destination").first() == (" Uk\t", None)


def test_bind_by_name_and_keep_extra(spark):
    raw = spark.createDataFrame(
        [("2017-01-02", "5", "8", "fr", "uk", "note")],
        "`date` string, flightId string, passengerId string, `to` string, `from` string, receivedBy string",
    )
    row = typed_legs(raw).first()
    assert tuple(row) == (8, 5, "uk", "fr", dt.date(2017, 1, 2), "note")
    assert typed_legs(raw).columns[-1] == "received_by"


def test_integer_ids_accepted(spark):
    raw = spark.createDataFrame(
        [(7, 3000000000, "a", "b", "2017-01-01")],
        "passengerId int, flightId bigint, `from` string, `to` string, `date` string",
    )
    assert typed_legs(raw).select("passenger_id", "flight_id").first() == (7, None)


def test_missing_column_named(spark):
    raw = raw_legs(spark, [("1", "1", "a", "b", "2017-01-01")]).drop("date")
    with pytest.raises(SchemaError, match="date"):
        typed_legs(raw)


def test_double_id_rejected(spark):
    raw = raw_legs(spark, [("1", "1", "a", "b", "2017-01-01")]).withColumn(
        "flightId", F.col("flightId").cast("double")
    )
    with pytest.raises(SchemaError, match="flightId"):
        typed_legs(raw)


def test_names_are_case_sensitive(spark):
    raw = spark.createDataFrame(
        [("1", "a", "b")], "PassengerId string, firstName string, lastName string"
    )
    with pytest.raises(SchemaError, match="passengerId"):
        typed_passengers(raw)


def test_passenger_names_kept(spark):
    # Made-up names for the test.
    raw = spark.createDataFrame(
        [(" 7", "  ANNA ", ""), ("x", "Zoë", "李")], "passengerId string, firstName string, lastName string"
    )
    assert [tuple(r) for r in typed_passengers(raw).collect()] == [
        (7, "  ANNA ", None),
        (None, "Zoë", "李"),
    ]


def test_csv_ingest_by_header(spark, tmp_path):
    path = tmp_path / "legs.csv"
    path.write_text("flightId,date,passengerId,to,from\n 5 ,2017-3-4,0008,fr,uk\n")
    row = typed_legs(read_raw(spark, str(path))).first()
    assert tuple(row) == (8, 5, "uk", "fr", dt.date(2017, 3, 4))
