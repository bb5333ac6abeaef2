"""Scalar expressions: number parsing, type fitting, times and the t quantile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.functions import stats, times, values


def one(spark, expr, data, dtype="string"):
    df = spark.createDataFrame([(d,) for d in data], f"x {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_parse_number_trims_and_rejects_text(spark):
    raw = [" 230.5 ", "12", "n/a", "-", "#VALUE!", "", None, "1e3", "02:95:3d:f0:df:86", "\t7.25\n", "+3", ".5"]
    got = one(spark, values.parse_number(F.col("x")), raw)
    assert got == [230.5, 12.0, None, None, None, None, None, 1000.0, None, 7.25, 3.0, 0.5]


def test_conform_rounds_half_away_from_zero_and_drops_overflow(spark):
    got = one(spark, values.conform(F.col("x"), T.DecimalType(4, 1)), [0.25, -0.25, 1000.0, 62.0, 0.35], "double")
    assert [None if g is None else str(g) for g in got] == ["0.3", "-0.3", None, "62.0", "0.4"]
    hours = one(spark, values.conform(F.col("x"), T.IntegerType()), [2.5, 3.49, 1e12], "double")
    assert hours == [3, 3, None]


def test_parse_strict_accepts_only_the_exact_format(spark):
    raw = ["2015/12/07 12:00:00", "2015/13/01 00:00:00", " 2015/12/07 12:00:00", "2015-12-07 12:00:00",
           "2015/05/22", "2015/02/30 00:00:00", "2016/02/29 23:59:59", None]
    got = one(spark, times.parse_strict(F.col("x"), times.SLASHED), raw)
    assert got == [dt.datetime(2015, 12, 7, 12), None, None, None, None, None, dt.datetime(2016, 2, 29, 23, 59, 59), None]


def test_floor_hour_and_second_arithmetic(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 29, 1, 59, 59), dt.datetime(2015, 3, 29, 3, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(
        times.floor_hour("a").alias("h"),
        times.seconds_between("a", "b").alias("s"),
        times.plus_seconds("a", 2).alias("p"),
        times.from_instant(times.to_instant("b")).alias("rt"),
    ).first()
    assert r["h"] == dt.datetime(2015, 3, 29, 1)
    assert r["s"] == 3602
    assert r["p"] == dt.datetime(2015, 3, 29, 2, 0, 1)
    assert r["rt"] == dt.datetime(2015, 3, 29, 3, 0, 1)


def test_time_helpers_ignore_the_session_zone(spark):
    # 2015-03-29 01:30 does not exist in Europe/London; wall-clock helpers must not care.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([(dt.datetime(2015, 3, 29, 1, 30),)], "a timestamp_ntz")
        r = df.select(times.floor_hour("a").alias("h"), times.seconds_between(times.epoch(), F.col("a")).alias("s")).first()
        assert r["h"] == dt.datetime(2015, 3, 29, 1)
        assert r["s"] == int((dt.datetime(2015, 3, 29, 1, 30) - dt.datetime(1970, 1, 1)).total_seconds())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_t_quantile_table_and_expansion(spark):
    got = one(spark, stats.t_quantile_975(F.col("x")), [3, 30, 31, 40, 1000, 0], "int")
    assert abs(got[0] - 3.182446305) < 1e-9
    assert abs(got[1] - 2.042272456) < 1e-9
    assert abs(got[2] - 2.039513446) < 1e-7
    assert abs(got[3] - 2.021075390) < 1e-7
    assert abs(got[4] - 1.962339081) < 1e-7
    assert got[5] is None
