"""The load forecast against held-out readings and on a small series that is made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lampyris import schema
from lampyris.functions.times import floor_hour, ntz
from lampyris.plans.forecast import CUTOFF, zone_load_forecast
from lampyris.sources import tables
from tests import rows as R
from tests.conftest import DATA_DIR, ts


def test_forecast_week_is_met_as_well_as_by_hourly_means(spark):
    folder = os.path.join(DATA_DIR, "sf0.1")
    readings = tables.readings(spark, folder).where("metered_power is not null")
    forecast = zone_load_forecast(readings, tables.daylight(spark, folder), CUTOFF)
    plain = readings.where(F.col("event_time") < ntz(CUTOFF)).groupBy("zone_path", F.hour("event_time").alias("h"))
    plain = plain.agg(F.avg("metered_power").alias("plain"))
    later = readings.where(F.col("event_time") >= ntz(CUTOFF)).withColumn("hour_start", floor_hour("event_time"))
    both = later.join(forecast, ["zone_path", "hour_start"]).withColumn("h", F.hour("hour_start")).join(plain, ["zone_path", "h"])
    error = both.agg(*[F.avg((F.col("metered_power") - F.col(c)) ** 2) for c in ("lamp_power", "plain")], F.count("*")).first()
    assert error[2] > 500 and error[0] <= 1.05 * error[1]


def test_forecast_ignores_later_rows_and_covers_hours_without_readings(spark):
    past = [dict(zone_path="A", lamp=f"L{i % 2}", event_time=f"2016-01-{d} 23:10:00", metered_power="80") for i, d in enumerate((10, 11, 12))]
    past.append(dict(zone_path="A", lamp="L1", event_time="2016-01-12 12:00:00", metered_power="0"))
    later = [dict(zone_path=z, lamp="new", event_time="2016-01-23 00:00:00", metered_power="999") for z in "AB"]
    daylight = spark.createDataFrame([(ts(f"2016-01-{d} 08:00:00"), ts(f"2016-01-{d} 16:30:00")) for d in range(10, 31)], schema.DAYLIGHT)
    known, all_rows = (zone_load_forecast(R.readings(spark, r), daylight, CUTOFF).orderBy("hour_start").collect() for r in (past, past + later))
    assert known == all_rows and len(known) == 168
    assert {r["zone_path"] for r in known} == {"A"} and {r["lamp_count"] for r in known} == {2}
    power = [r["lamp_power"] for r in known[:24]]
    assert max(power) == power[23] <= 80 and min(power) == power[12] >= 0 and power[12] < power[16] < power[17]
    assert known[5]["zone_power"] == 2 * known[5]["lamp_power"]
