"""What the lamps did against daylight, and the energy that their counters measured.

Daylight is a table of one row per date with its sunrise and sunset; all other time is dark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris import schema
from lampyris.functions.times import epoch_seconds
from lampyris.functions.values import conform, parse_number
from lampyris.operators import filters
from lampyris.operators.ranking import ordered_positions, with_previous
from lampyris.plans.ingest import conform_sql, streetlights
from lampyris.sources import tables

LAMP = ("zone_path", "lamp")


def in_the_dark(df: DataFrame, daylight: DataFrame) -> DataFrame:
    """Rows whose event time lies in no daylight row's ``[sunrise, sunset)``, found by their date."""
    days = daylight.select("sunrise", "sunset", F.to_date("sunrise").alias("_date"))
    light = (F.to_date("event_time") == F.col("_date")) & (F.col("event_time") >= F.col("sunrise")) & (F.col("event_time") < F.col("sunset"))
    return df.join(days, light, "left_anti")


# -- outages ---------------------------------------------------------------------------


def outages(readings: DataFrame, daylight: DataFrame) -> DataFrame:
    """From when to when each lamp drew no power in the dark, and when it was next seen lit.

    An outage is a longest run of a lamp's dark readings without power; readings by daylight do
    not matter. Each dark reading carries the number of lit ones up to it, which the readings of
    one outage share, so that a busy lamp's runs are found over many partitions.
    """
    powered = in_the_dark(readings.where(F.col("metered_power").isNotNull()), daylight)
    dark = powered.groupBy(*LAMP, "event_time").agg(F.max("metered_power").alias("power"))
    lit = dark.withColumn("lit", (F.col("power") > 0).cast("long")).drop("power")
    runs = ordered_positions(lit, ["event_time"], LAMP, weight="lit", position="run")
    off = F.col("lit") == 0
    # The lit reading that ends an outage counts itself; without that it belongs to the same run.
    found = runs.groupBy(*LAMP, (F.col("run") - F.col("lit")).alias("run")).agg(
        F.min(F.when(off, F.col("event_time"))).alias("out_since"),
        F.max(F.when(off, F.col("event_time"))).alias("last_out"),
        F.min(F.when(~off, F.col("event_time"))).alias("restored_at"),
        F.count(F.when(off, 1)).alias("reading_count"),
    )
    return found.where(F.col("reading_count") > 0).drop("run")


def lamp_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every lamp's outages over the stored readings."""
    return outages(tables.readings(spark, folder), tables.daylight(spark, folder))


_DARK_SQL = "NOT EXISTS (FROM daylight d WHERE r.event_time >= d.sunrise AND r.event_time < d.sunset)"

LAMP_OUTAGES_SQL = f"""
WITH dark AS (SELECT zone_path, lamp, event_time, max(metered_power) > 0 AS lit FROM readings r
              WHERE metered_power IS NOT NULL AND {_DARK_SQL} GROUP BY ALL),
n AS (SELECT *, lead(event_time) OVER w AS next_time,
             row_number() OVER w - row_number() OVER (PARTITION BY zone_path, lamp, lit ORDER BY event_time) AS run
      FROM dark WINDOW w AS (PARTITION BY zone_path, lamp ORDER BY event_time))
SELECT zone_path, lamp, min(event_time) AS out_since, max(event_time) AS last_out,
       arg_max(struct_pack(t := next_time), event_time).t AS restored_at, count(*) AS reading_count
FROM n WHERE NOT lit GROUP BY zone_path, lamp, run
"""


# -- burning hours ---------------------------------------------------------------------


def daylight_before(daylight: DataFrame, dates: DataFrame) -> DataFrame:
    """For each date from the first to the last of both tables the daylight of earlier dates, in seconds.

    ``dates`` has event_date. The result has one row per calendar day: event_date, sunrise,
    sunset, before.
    """
    days = daylight.distinct().select(F.to_date("sunrise").alias("event_date"), "sunrise", "sunset")
    span = days.select("event_date").union(dates.select("event_date")).agg(F.min("event_date").alias("a"), F.max("event_date").alias("b"))
    calendar = span.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("event_date"))
    length = F.coalesce(epoch_seconds("sunset") - epoch_seconds("sunrise"), F.lit(0))
    earlier = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    return calendar.join(days, "event_date", "left").withColumn("before", F.coalesce(F.sum(length).over(earlier), F.lit(0)))


def burning_hours(readings: DataFrame, daylight: DataFrame) -> DataFrame:
    """Per lamp and day, the growth of its running-hours counter and the dark hours since its last closing reading.

    With the daylight before any time as a running sum, the dark time between two readings is
    the difference of one lookup for each. A lamp has one closing reading a day, so its series
    is short.
    """
    counted = readings.where(F.col("running_hours").isNotNull())
    last = F.max(F.struct("event_time", "running_hours")).alias("last")
    closing = counted.groupBy(*LAMP, F.to_date("event_time").alias("event_date")).agg(last)
    closing = closing.select(*LAMP, "event_date", F.col("last.event_time").alias("closing_time"), "last.running_hours")
    now = epoch_seconds("closing_time")
    today = F.least(now, epoch_seconds("sunset")) - epoch_seconds("sunrise")
    light = F.col("before") + F.greatest(F.coalesce(today, F.lit(0)), F.lit(0))
    timed = closing.join(daylight_before(daylight, closing), "event_date").withColumn("dark", now - light)

    series = Window.partitionBy(*LAMP).orderBy("event_date")
    growth = F.col("running_hours") - F.lag("running_hours").over(series)
    out = timed.select(
        *LAMP,
        "event_date",
        "closing_time",
        F.lag("closing_time").over(series).alias("previous_time"),
        F.when(growth >= 0, growth).alias("burned_hours"),
        ((F.col("dark") - F.lag("dark").over(series)) / 3600).alias("dark_hours"),
    )
    return out.withColumn("burning_by_day", F.col("burned_hours") >= F.col("dark_hours") + 1)


def lamp_burning_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Burning hours of every lamp and day over the stored readings."""
    return burning_hours(tables.readings(spark, folder), tables.daylight(spark, folder))


LAMP_BURNING_HOURS_SQL = """
WITH c AS (SELECT zone_path, lamp, CAST(event_time AS DATE) AS event_date,
                  max(struct_pack(t := event_time, h := running_hours)) AS m
           FROM readings WHERE running_hours IS NOT NULL GROUP BY ALL),
p AS (SELECT zone_path, lamp, event_date, m.t AS closing_time, lag(m.t) OVER w AS previous_time, m.h - lag(m.h) OVER w AS growth
      FROM c WINDOW w AS (PARTITION BY zone_path, lamp ORDER BY event_date)),
l AS (SELECT p.zone_path, p.lamp, p.event_date,
             sum(epoch(least(d.sunset, p.closing_time)) - epoch(greatest(d.sunrise, p.previous_time))) AS light
      FROM p JOIN (SELECT DISTINCT * FROM daylight) d ON d.sunrise < p.closing_time AND d.sunset > p.previous_time GROUP BY ALL)
SELECT p.* EXCLUDE (growth), CASE WHEN growth >= 0 THEN growth END AS burned_hours,
       (epoch(closing_time) - epoch(previous_time) - coalesce(light, 0)) / 3600 AS dark_hours, burned_hours >= dark_hours + 1 AS burning_by_day
FROM p LEFT JOIN l ON l.zone_path = p.zone_path AND l.lamp IS NOT DISTINCT FROM p.lamp AND l.event_date = p.event_date
"""


# -- energy ----------------------------------------------------------------------------


def counters(log: DataFrame, devices: DataFrame, field: str, kind: T.DataType | None = None) -> DataFrame:
    """Each streetlight's value of a field at every event time: device_id, event_time, value.

    Values are fitted to ``kind``, by default the stored type of the field's metric.

    Of several uploads the latest counts, then the greatest value. Values that are no numbers
    or too wide for their column, and those without an upload time, are left out.
    """
    kind = kind or schema.METRIC_TYPES[schema.FIELD_TO_COLUMN[field]]
    rows = filters.only_metrics(log, [field]).where(F.col("update_time").isNotNull())
    rows = rows.join(streetlights(devices), "device_id").where(F.col("zone_path").isNotNull())
    typed = rows.select("device_id", "event_time", "update_time", conform(parse_number("value"), kind).alias("value"))
    latest = typed.where(F.col("value").isNotNull()).groupBy("device_id", "event_time").agg(F.max(F.struct("update_time", "value")).alias("last"))
    return latest.select("device_id", "event_time", "last.value")


def zone_energy(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Monthly energy use of every zone with its subzones, from the devices' cumulative counters.

    A counter's growth since the device's previous one belongs to the month of the later one; a
    fall is a reset and adds nothing. Devices are summed up by month before their zones multiply
    them, once for each level of the zone path.
    """
    steps = with_previous(counters(log, devices, "Energy"), ["event_time"], ["device_id"], ["value"])
    growth = F.col("value") - F.col("previous_value")
    monthly = steps.where(growth.isNotNull()).groupBy("device_id", F.trunc("event_time", "month").alias("month")).agg(
        F.sum(F.greatest(growth, F.lit(0))).alias("energy"), F.count(F.when(growth < 0, 1)).alias("resets")
    )
    parts = F.split("zone_path", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    zones = streetlights(devices).select("device_id", F.explode(above).alias("zone")).where(F.col("zone") != "")
    return monthly.join(zones, "device_id").groupBy("zone", "month").agg(
        F.count(F.lit(1)).alias("device_count"),
        F.sum("energy").cast("decimal(18,1)").alias("energy_used"),
        F.sum("resets").alias("reset_count"),
    )


def zone_energy_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy use of every zone over all landed log values."""
    return zone_energy(tables.log_values(spark, folder), tables.devices(spark, folder))


def counters_sql(field: str, kind: T.DataType | None = None) -> str:
    """The values of one field as SQL: device_id, event_time, value."""
    number = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
    value = conform_sql(f"NULLIF(regexp_extract(value, '{number}', 1), '')::DOUBLE", kind or schema.METRIC_TYPES[schema.FIELD_TO_COLUMN[field]])
    return f"""
SELECT device_id, event_time, max(struct_pack(u := update_time, v := v)).v AS value
FROM (SELECT device_id, event_time, update_time, {value} AS v FROM log_values JOIN devices USING (device_id)
      WHERE field = '{field}' AND category = 'streetlight' AND update_time IS NOT NULL)
WHERE v IS NOT NULL GROUP BY ALL
"""


ZONE_ENERGY_MONTHLY_SQL = f"""
WITH s AS (SELECT device_id, CAST(date_trunc('month', event_time) AS DATE) AS month,
                  value - lag(value) OVER (PARTITION BY device_id ORDER BY event_time) AS growth FROM ({counters_sql("Energy")})),
z AS (SELECT device_id, unnest([zone_path[:i] FOR i IN range(1, length(zone_path) + 1)
                                IF i = length(zone_path) OR zone_path[i + 1] = '/']) AS zone FROM devices)
SELECT zone, month, count(DISTINCT device_id) AS device_count,
       CAST(coalesce(sum(growth) FILTER (WHERE growth > 0), 0) AS DECIMAL(18,1)) AS energy_used,
       count(*) FILTER (WHERE growth < 0) AS reset_count
FROM s JOIN z USING (device_id) WHERE growth IS NOT NULL GROUP BY zone, month
"""
