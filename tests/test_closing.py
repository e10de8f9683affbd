"""Flight days are closed once, whatever the batches; late deliveries are kept apart."""

import datetime as dt

from helpers import rows

from flightdeck.streaming import closing

D = dt.date.fromisoformat
RAW = "date string, flightId string, passengerId string, to string, from string, receivedAt timestamp_ntz"


def deliver(spark, source, *found):
    raw = [(day, "1", who, "fr", "uk", at and dt.datetime.fromisoformat(at)) for who, day, at in found]
    spark.createDataFrame(raw, RAW).coalesce(1).write.mode("append").parquet(source)


def test_days_close_when_no_delivery_can_be_in_time(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    run = lambda: closing.close_flight_days(spark, source, out, checkpoint, max_files_per_trigger=1)
    closed = lambda: rows(spark.read.parquet(f"{out}/closed").where("flight_date is not null").select("flight_date", "legs"), "flight_date")
    # The flight of June is announced early and must not close the days of January.
    deliver(spark, source, ("1", "2019-01-01", "2019-01-02"), ("1", "2019-01-01", "2019-01-03"), ("9", "2019-06-01", "2019-01-03"))
    deliver(spark, source, ("2", "2019-01-01", "2019-01-08T23:59:59"), ("3", "2019-01-05", "2019-01-06"), ("4", "", "2019-01-08"))
    assert rows(run(), "flight_date") == [(D("2019-01-01"), 2, 0), (D("2019-01-05"), 1, 0), (D("2019-06-01"), 1, 0)]
    deliver(spark, source, ("5", "2019-01-01", "2019-01-09"), ("6", "2019-01-05", "2019-01-12"), ("7", "2019-01-05", None))
    deliver(spark, source, ("8", "2019-01-20", "2019-01-20"), ("5", "2019-01-01", "2019-01-21"))
    want = [(D("2019-01-01"), 2, 2), (D("2019-01-05"), 2, 0), (D("2019-01-20"), 1, 0), (D("2019-06-01"), 1, 0)]
    for _ in range(2):  # the second run finds nothing new
        assert rows(run(), "flight_date") == want
    deliver(spark, source, ("8", "2019-01-21", "2019-01-22"))
    run()
    assert closed() == [(D("2019-01-01"), 2), (D("2019-01-05"), 2)]
    assert spark.read.parquet(f"{out}/late").count() == 2 and spark.read.parquet(f"{out}/unusable").count() == 2
