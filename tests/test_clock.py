import datetime as dt

from strata.functions.cleaning import parse_wall_clock
from strata.functions.clock import micros_between


def test_durations_ignore_daylight_saving(spark):
    rows = [(dt.datetime(2018, 11, 3), dt.datetime(2018, 11, 5, 0, 0, 1, 500000)), (dt.datetime(2018, 2, 18, 12), dt.datetime(2018, 2, 17)), (None, dt.datetime(2018, 1, 1))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        frame = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in frame.select(micros_between("a", "b")).collect()] == [172_801_500_000, -129_600_000_000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_line_break_after_a_date_is_no_date(spark):
    frame = spark.createDataFrame([("2018-02-03 01:02:03",), ("2018-02-03 01:02:03\n",), ("2018-02-03\r\n",)], "t string")
    assert [r[0] for r in frame.select(parse_wall_clock("t")).collect()] == [dt.datetime(2018, 2, 3, 1, 2, 3), None, None]
