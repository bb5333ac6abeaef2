"""The lighting load that each zone will need, hour by hour, for buying electricity ahead."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris.functions.times import as_datetime, epoch_seconds, ntz
from lampyris.sources import tables

CUTOFF = "2016-01-23 00:00:00"
HOURS = 168
# Means of few readings lean towards a wider mean, which counts as this many readings: that of the
# hour of day for an hour in the dark or in daylight, and that of the zone for an hour of day.
HOUR_WEIGHT = 20
ZONE_WEIGHT = 1


def _leaning(total: str, n: str, wider: Column, weight: int) -> Column:
    return (F.coalesce(total, F.lit(0.0)) + wider * weight) / (F.coalesce(n, F.lit(0)) + weight)


def zone_load_forecast(readings: DataFrame, daylight: DataFrame, cutoff, hours: int = HOURS) -> DataFrame:
    """Expected power of one lamp, and of all lamps, of each zone in each clock hour from ``cutoff`` on.

    A zone's readings before the cutoff give its mean power for each hour of day, in the dark and
    in daylight apart. An hour in which the sun rises or sets takes its share of both, so the
    forecast moves with the seasons as far as the lamps did.
    """
    start = as_datetime(cutoff)
    date = F.to_date("sunrise").alias("_date")
    days = daylight.groupBy(date).agg(F.min("sunrise").alias("sunrise"), F.max("sunset").alias("sunset"))

    past = readings.where(F.col("metered_power").isNotNull() & (F.col("event_time") < ntz(start)))
    lit = F.coalesce((F.col("event_time") >= F.col("sunrise")) & (F.col("event_time") < F.col("sunset")), F.lit(False))
    timed = past.join(days, F.to_date("event_time") == F.col("_date"), "left").withColumn("lit", lit)
    power, hour = F.col("metered_power"), F.hour("event_time").alias("hour")

    def totals(of: str) -> list[Column]:
        chosen = {"all": F.lit(True), "lit": F.col("lit"), "dark": ~F.col("lit")}[of]
        return [F.count_if(chosen).alias(f"{of}_n"), F.sum(F.when(chosen, power)).cast("double").alias(f"{of}_total")]

    by_hour = timed.groupBy("zone_path", hour).agg(*totals("all"), *totals("lit"), *totals("dark"))
    zone_sums = [F.sum(f"{of}_{c}").alias(f"zone_{of}_{c}") for of in ("all", "lit", "dark") for c in ("n", "total")]
    zones = by_hour.groupBy("zone_path").agg(*zone_sums)
    lamps = past.select("zone_path", "lamp").distinct().groupBy("zone_path").agg(F.count("*").alias("lamp_count"))

    last = start + _dt.timedelta(hours=hours - 1)
    ahead = F.explode(F.sequence(ntz(start), ntz(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    begin = epoch_seconds("hour_start")
    overlap = F.least(begin + 3600, epoch_seconds("sunset")) - F.greatest(begin, epoch_seconds("sunrise"))
    share = F.greatest(F.coalesce(overlap, F.lit(0)), F.lit(0)) / 3600
    wanted = zones.join(lamps, "zone_path").select("*", ahead).withColumn("hour", F.hour("hour_start"))
    wanted = wanted.join(days, F.to_date("hour_start") == F.col("_date"), "left").join(by_hour, ["zone_path", "hour"], "left")

    def expected(of: str) -> Column:
        zone = _leaning(f"zone_{of}_total", f"zone_{of}_n", F.col("zone_all_total") / F.col("zone_all_n"), ZONE_WEIGHT)
        return _leaning(f"{of}_total", f"{of}_n", _leaning("all_total", "all_n", zone, ZONE_WEIGHT), HOUR_WEIGHT)

    lamp_power = F.greatest(share * expected("lit") + (1 - share) * expected("dark"), F.lit(0.0))
    out = wanted.select("zone_path", "hour_start", lamp_power.alias("lamp_power"), "lamp_count")
    return out.withColumn("zone_power", F.col("lamp_power") * F.col("lamp_count"))


def zone_load_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """The load of all zones in the week after the cutoff."""
    return zone_load_forecast(tables.readings(spark, folder), tables.daylight(spark, folder), CUTOFF)
