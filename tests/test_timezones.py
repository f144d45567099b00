"""Buckets and event times do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from logsieve.functions import timefmt


def _values(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("150124", "103000")], "d string, t string")
        ts = timefmt.log_event_ts(F.col("d"), F.col("t"))
        row = df.select(
            F.unix_micros(ts).alias("event"),
            F.unix_micros(timefmt.hour_start(ts)).alias("hour"),
            F.unix_micros(timefmt.minute_start(ts)).alias("minute"),
            timefmt.utc_date(ts).alias("day"),
            timefmt.iso_utc(ts).alias("iso"),
            timefmt.iso_utc(F.lit(None).cast("timestamp")).alias("none"),
        ).first()
        return tuple(row)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_same_results_in_any_session_zone(spark):
    utc = _values(spark, "UTC")
    assert _values(spark, "America/New_York") == utc == _values(spark, "Asia/Kolkata")
    event = dt.datetime(2024, 1, 15, 5, 0, tzinfo=dt.timezone.utc)
    assert utc[0] == int(event.timestamp() * 1_000_000)
    assert utc[1] == utc[0] and utc[3] == dt.date(2024, 1, 15)
    assert utc[4] == "2024-01-15T05:00:00+00:00" and utc[5] is None
