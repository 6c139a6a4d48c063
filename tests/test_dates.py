import datetime as dt

import pytest
from pyspark.sql import functions as F

from requestlens.functions import creation_day, decimal_number, readable_timestamp
from requestlens.functions.dates import with_parsed_dates
from requestlens.functions.numbers import whole_number

CASES = [
    ("1/2/2015 3:4:5 pm", dt.datetime(2015, 1, 2, 15, 4, 5), dt.date(2015, 1, 2)),
    ("01/05/2015 12:00:00 AM", dt.datetime(2015, 1, 5, 0, 0), dt.date(2015, 1, 5)),
    ("01/05/2015 12:30:00 PM", dt.datetime(2015, 1, 5, 12, 30), dt.date(2015, 1, 5)),
    ("01/02/2015 13:00:00 PM", None, dt.date(2015, 1, 2)),
    ("01/02/2015 00:10:00 AM", None, dt.date(2015, 1, 2)),
    ("02/30/2015 01:00:00 AM", None, None),
    ("02/29/2016 01:00:00 am", dt.datetime(2016, 2, 29, 1, 0), dt.date(2016, 2, 29)),
    ("2015-03-04T10:11:12.000", None, None),
    ("", None, None),
    (None, None, None),
    ("01/02/2015  03:00:00 PM", None, None),
    ("01/02/2015 03:00:00 PM ", None, None),
    ("01/02/2015 03:00:00 PM\n", None, None),
    ("13/02/2015 03:00:00 PM", None, None),
    ("01/02/2015 03:60:00 PM", None, None),
]


@pytest.mark.parametrize("text,ts,day", CASES)
def test_date_readers(spark, text, ts, day):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(readable_timestamp(F.col("s")).alias("ts"), creation_day(F.col("s")).alias("d")).first()
    assert row["ts"] == ts
    assert row["d"] == day


def test_daylight_saving_gap_is_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/08/2015 02:30:00 AM", "03/08/2015 04:00:00 AM")], "a string, b string")
        secs = df.select(
            (readable_timestamp(F.col("b")) - readable_timestamp(F.col("a"))).cast("long").alias("s")
        ).first()["s"]
        assert secs == 5400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text,value",
    [("926682", 926682.0), ("-1.5", -1.5), (".5", 0.5), ("N/A", None), ("", None), (None, None), ("1d", None), (" 1", None)],
)
def test_decimal_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(decimal_number(F.col("s")).alias("v")).first()["v"] == value


def test_strict_reading_raises(spark):
    from requestlens.operators.cleanse import with_timestamps

    good = spark.createDataFrame([("01/02/2015 03:00:00 PM", "")], "created_date string, closed_date string")
    assert with_timestamps(good, strict=True).count() == 1
    bad = spark.createDataFrame([("02/30/2015 01:00:00 AM", None)], "created_date string, closed_date string")
    assert with_timestamps(bad).first()["created_ts"] is None
    with pytest.raises(Exception):
        with_timestamps(bad, strict=True).collect()


def test_a_final_newline_makes_text_unreadable(spark):
    df = spark.createDataFrame([("01/02/2015 03:00:00 PM\n", "12\n")], "d string, n string")
    parsed = with_parsed_dates(df, timestamps={"ts": "d"}, days={"day": "d"})
    numbers = [decimal_number(F.col("n")), whole_number(F.col("n"))]
    assert tuple(parsed.select("ts", "day", *numbers).first()) == (None, None, None, None)
