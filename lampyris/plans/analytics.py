"""Fleet analytics over the stored readings table.

Hourly and hour-of-day means, per-lamp spread, column profiles, yearly totals, a total
sort order, lamp ranking, unpivoted measures, deduplicated readings, box plots and
outliers, trend lines and bands, zero-voltage days and daily energy use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.functions import stats
from lampyris.functions.times import floor_hour
from lampyris.operators import aggregates, boxplot, filters, trend
from lampyris.operators.merge import earliest_upload
from lampyris.operators.pivot import to_long
from lampyris.operators.ranking import ordered_positions, rank_by_mean, sort_positions
from lampyris.sources import tables

AVG_COLUMNS = ", ".join(f"sum({m})::DOUBLE / count({m}) AS avg_{m}" for m in schema.METRIC_COLUMNS)


def hourly_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and the seven metric means per zone and clock hour over the whole table."""
    return aggregates.hourly_averages(tables.readings(spark, folder), ("zone_path",))


HOURLY_AVERAGES_SQL = f"""
SELECT zone_path, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count, {AVG_COLUMNS}
FROM readings GROUP BY 1, 2
"""


def lamp_hourly_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per lamp and clock hour: row count and every metric mean, fleet-wide."""
    return aggregates.hourly_averages(tables.readings(spark, folder), ("zone_path", "lamp"))


LAMP_HOURLY_SERIES_SQL = f"""
SELECT zone_path, lamp, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count, {AVG_COLUMNS}
FROM readings GROUP BY 1, 2, 3
"""


def hour_of_day_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily profile: row count and metric means per zone and hour of day across all dates."""
    return aggregates.hour_profile(tables.readings(spark, folder), ("zone_path",))


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT zone_path, CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS row_count, {AVG_COLUMNS}
FROM readings GROUP BY 1, 2
"""

_LONG_SQL = " UNION ALL ".join(
    f"SELECT zone_path, lamp, '{m}' AS metric, {m}::DECIMAL(16,6) AS value FROM readings" for m in schema.METRIC_COLUMNS
)


def lamp_mean_stddev_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per lamp and metric: count, mean and sample standard deviation over all stored rows."""
    return aggregates.spread(tables.readings(spark, folder), ("zone_path", "lamp"))


LAMP_MEAN_STDDEV_SQL = f"""
SELECT zone_path, lamp, metric, count(value) AS value_count,
       sum(value)::DOUBLE / count(value) AS mean_value, stddev_samp(value::DOUBLE) AS stddev_value
FROM ({_LONG_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact statistics of each metric column of the stored table."""
    return aggregates.column_profile(tables.readings(spark, folder))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS column_name, count(*) AS row_count, count({m}) AS non_null_count,
       count(DISTINCT {m}) AS distinct_count, min({m})::DOUBLE AS min_value, max({m})::DOUBLE AS max_value,
       median({m}::DOUBLE) AS median_value FROM readings"""
    for m in schema.METRIC_COLUMNS
)


def column_profile_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Column statistics from sketches, for tables too large for exact distinct counts."""
    return aggregates.column_profile_approx(tables.readings(spark, folder))


def zone_domain_job(spark: SparkSession, folder: str, start="2015-03-22 00:00:00", end="2016-01-05 23:59:59") -> DataFrame:
    """Zones that still have rows in a closed event-time range."""
    rows = filters.in_range(tables.readings(spark, folder), start, end, closed=True)
    return aggregates.domain(rows, "zone_path")


ZONE_DOMAIN_SQL = """
SELECT DISTINCT zone_path FROM readings
WHERE event_time BETWEEN TIMESTAMP '2015-03-22 00:00:00' AND TIMESTAMP '2016-01-05 23:59:59'
"""


def yearly_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared default totals per year."""
    return aggregates.default_rollup(tables.readings(spark, folder))


YEARLY_ROLLUP_SQL = (
    "SELECT CAST(year(event_time) AS INTEGER) AS year, count(*) AS row_count, "
    + ", ".join(
        f"sum({m}) AS sum_{m}" if m != "running_hours" else "sum(running_hours)::BIGINT AS sum_running_hours"
        for m in schema.METRIC_COLUMNS
    )
    + ", count(zone_path) AS zone_count, count(lamp) AS lamp_count, count(DISTINCT main_voltage) AS distinct_voltages"
    + " FROM readings GROUP BY 1"
)


# Zone, lamp, event time, then update time with nulls first; the metrics break the
# remaining ties so that equal positions never depend on partitioning.
def sort_order() -> list:
    return ["zone_path", "lamp", "event_time"] + [
        F.col(c).asc_nulls_first() for c in ("update_time", *schema.METRIC_COLUMNS)
    ]


def sort_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading with its 1-based position in (zone, lamp, event time, update time) order."""
    ranked = sort_positions(tables.readings(spark, folder), sort_order())
    return ranked.select("position", *schema.READING_COLUMNS)


SORT_READINGS_SQL = """
SELECT row_number() OVER (ORDER BY zone_path, lamp, event_time, update_time NULLS FIRST,
  temperature NULLS FIRST, running_hours NULLS FIRST, energy NULLS FIRST, lamp_current NULLS FIRST,
  main_voltage NULLS FIRST, metered_power NULLS FIRST, power_factor NULLS FIRST) AS position, *
FROM readings
"""


def rank_lamps_job(spark: SparkSession, folder: str, metric: str = "main_voltage") -> DataFrame:
    """Lamps of each zone ordered by the ascending mean of one metric."""
    means = aggregates.lamp_means(tables.readings(spark, folder), metric, ("zone_path", "lamp"))
    return rank_by_mean(means, "mean_value", ("zone_path",), "lamp", "lamp_rank").select(
        "zone_path", "lamp", "mean_value", "lamp_rank"
    )


RANK_LAMPS_SQL = """
SELECT zone_path, lamp, mean_value,
       CAST(row_number() OVER (PARTITION BY zone_path ORDER BY round(mean_value, 6) ASC NULLS FIRST, lamp) AS INTEGER) AS lamp_rank
FROM (SELECT zone_path, lamp, sum(main_voltage)::DOUBLE / count(main_voltage) AS mean_value
      FROM readings GROUP BY 1, 2)
"""


def measures_long_form_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reading as seven (measure, value) rows, nulls kept."""
    return to_long(tables.readings(spark, folder))


MEASURES_LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT zone_path, lamp, event_time, update_time, '{m}' AS measure, {m}::DOUBLE AS value FROM readings"
    for m in schema.METRIC_COLUMNS
)


def dedup_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """One stored reading per (zone, lamp, event time): the earliest upload, nulls last."""
    return earliest_upload(tables.readings(spark, folder))


DEDUP_READINGS_SQL = """
SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY zone_path, lamp, event_time ORDER BY update_time NULLS LAST) = 1
"""


def lamp_box_plots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of every metric for every lamp over its distinct values."""
    long = aggregates.metrics_long(tables.readings(spark, folder), ("zone_path", "lamp"))
    return boxplot.box_stats(long, "value", ("zone_path", "lamp", "metric"), distinct=True)


def lamp_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every box-plot outlier value per lamp and metric."""
    long = aggregates.metrics_long(tables.readings(spark, folder), ("zone_path", "lamp"))
    return boxplot.outliers(long, "value", ("zone_path", "lamp", "metric"), distinct=True)


def _power_points(spark: SparkSession, folder: str) -> DataFrame:
    readings = tables.readings(spark, folder)
    return aggregates.points(readings, ("zone_path", "lamp"), ("temperature", "metered_power"))


def lamp_power_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per lamp, the least-squares line of metered power on temperature over distinct points."""
    lines = trend.trend_lines(_power_points(spark, folder), "temperature", "metered_power", ("zone_path", "lamp"))
    return lines.select("zone_path", "lamp", "n_points", "slope", "intercept", "r2")


def lamp_trend_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 95% band for the mean around each lamp's power-on-temperature line, at every point."""
    bands = trend.trend_bands(_power_points(spark, folder), "temperature", "metered_power", ("zone_path", "lamp"))
    return bands.select("zone_path", "lamp", "temperature", "metered_power", "fitted", "band_low", "band_high")


# Box statistics in SQL: ranks over distinct values, hinges, then whiskers against the fences.
def box_sql(points_sql: str, group: str) -> str:
    """SQL for box statistics over ``points_sql`` yielding (group columns..., v)."""
    return f"""
WITH p AS (SELECT DISTINCT {group}, v FROM ({points_sql}) WHERE v IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY v) AS rk, count(*) OVER (PARTITION BY {group}) AS n FROM p),
h AS (
  SELECT {group}, max(n) AS n_points,
    (max(CASE WHEN rk = floor((n + 1) / 2) THEN v END) + max(CASE WHEN rk = ceil((n + 1) / 2) THEN v END)) / 2 AS median,
    (max(CASE WHEN rk = floor((floor((n + 1) / 2) + 1) / 2) THEN v END)
      + max(CASE WHEN rk = ceil((floor((n + 1) / 2) + 1) / 2) THEN v END)) / 2 AS lower_hinge,
    (max(CASE WHEN rk = n + 1 - floor((floor((n + 1) / 2) + 1) / 2) THEN v END)
      + max(CASE WHEN rk = n + 1 - ceil((floor((n + 1) / 2) + 1) / 2) THEN v END)) / 2 AS upper_hinge
  FROM r GROUP BY {group}),
f AS (SELECT *, lower_hinge - (upper_hinge - lower_hinge) * 1.5 AS lo, upper_hinge + (upper_hinge - lower_hinge) * 1.5 AS hi FROM h)
SELECT {group}, n_points, median, lower_hinge, upper_hinge,
  min(CASE WHEN v BETWEEN lo AND hi THEN v END) AS lower_whisker,
  max(CASE WHEN v BETWEEN lo AND hi THEN v END) AS upper_whisker,
  count(CASE WHEN NOT (v BETWEEN lo AND hi) THEN 1 END) AS outlier_count
FROM p JOIN f USING ({group})
GROUP BY {group}, n_points, median, lower_hinge, upper_hinge
"""


_LONG_DOUBLE_SQL = " UNION ALL ".join(
    f"SELECT zone_path, lamp, '{m}' AS metric, {m}::DOUBLE AS v FROM readings" for m in schema.METRIC_COLUMNS
)

LAMP_BOX_PLOTS_SQL = box_sql(_LONG_DOUBLE_SQL, "zone_path, lamp, metric")

LAMP_OUTLIERS_SQL = f"""
WITH b AS ({LAMP_BOX_PLOTS_SQL}), p AS (SELECT DISTINCT zone_path, lamp, metric, v FROM ({_LONG_DOUBLE_SQL}) WHERE v IS NOT NULL)
SELECT zone_path, lamp, metric, v AS value, CASE WHEN v < lower_whisker THEN 'low' ELSE 'high' END AS side
FROM p JOIN b USING (zone_path, lamp, metric)
WHERE v < lower_whisker OR v > upper_whisker
"""

# Student t table and expansion for the band, as SQL.
def t_sql(df: str) -> str:
    table = ", ".join(repr(x) for x in stats.T_975)
    return (
        f"CASE WHEN {df} < 1 THEN NULL WHEN {df} <= 30 THEN ([{table}])[{df}::INTEGER] "
        f"ELSE {stats._Z} + {stats._G1} / {df} + {stats._G2} / ({df})^2 + {stats._G3} / ({df})^3 + {stats._G4} / ({df})^4 END"
    )


def trend_sql(points_sql: str, group: str, x: str, y: str) -> str:
    """SQL for per-group lines and bands over ``points_sql`` (distinct, doubles)."""
    return f"""
WITH p AS (SELECT DISTINCT * FROM ({points_sql}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
s AS (SELECT {group}, count(*) AS n_points, regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy,
             regr_sxy({y}, {x}) AS sxy, avg({x}) AS mx, avg({y}) AS my FROM p GROUP BY {group}),
l AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope,
             my - (CASE WHEN sxx <> 0 THEN sxy / sxx END) * mx AS intercept,
             CASE WHEN sxx <> 0 AND syy <> 0 THEN sxy * sxy / (sxx * syy) END AS r2 FROM s)
SELECT p.*, l.n_points, l.slope, l.intercept, l.r2, l.intercept + l.slope * p.{x} AS fitted,
  CASE WHEN l.n_points >= 3 AND l.sxx <> 0 THEN
    {t_sql('(l.n_points - 2)')} * sqrt(greatest(0, l.syy - l.sxy * l.sxy / l.sxx) / (l.n_points - 2))
      * sqrt(1.0 / l.n_points + (p.{x} - l.mx) * (p.{x} - l.mx) / l.sxx) END AS half
FROM p JOIN l USING ({group})
"""


_POWER_POINTS_SQL = "SELECT zone_path, lamp, temperature::DOUBLE AS temperature, metered_power::DOUBLE AS metered_power FROM readings"

LAMP_POWER_TRENDS_SQL = f"""
SELECT DISTINCT zone_path, lamp, n_points, slope, intercept, r2
FROM ({trend_sql(_POWER_POINTS_SQL, 'zone_path, lamp', 'temperature', 'metered_power')})
"""

LAMP_TREND_BANDS_SQL = f"""
SELECT zone_path, lamp, temperature, metered_power, fitted, fitted - half AS band_low, fitted + half AS band_high
FROM ({trend_sql(_POWER_POINTS_SQL, 'zone_path, lamp', 'temperature', 'metered_power')})
"""


# -- supply faults ---------------------------------------------------------------------


def voltage_dropouts(readings: DataFrame) -> DataFrame:
    """Per zone and event date with at least one reading of zero mains voltage: a feeder-fault report.

    voltage_rows counts readings with a voltage, dropout_rows those at zero, dropout_lamps
    the distinct lamps with a zero reading that day, and dropout_share their ratio.
    """
    v = F.col("main_voltage")
    daily = readings.where(v.isNotNull()).groupBy("zone_path", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("voltage_rows"),
        F.count(F.when(v == 0, 1)).alias("dropout_rows"),
        F.count_distinct(F.when(v == 0, F.col("lamp"))).alias("dropout_lamps"),
    )
    return daily.where(F.col("dropout_rows") > 0).withColumn(
        "dropout_share", F.col("dropout_rows") / F.col("voltage_rows")
    )


def voltage_dropouts_job(spark: SparkSession, folder: str) -> DataFrame:
    return voltage_dropouts(tables.readings(spark, folder))


VOLTAGE_DROPOUTS_SQL = """
SELECT zone_path, CAST(event_time AS DATE) AS event_date, count(*) AS voltage_rows,
       count(*) FILTER (WHERE main_voltage = 0) AS dropout_rows,
       count(DISTINCT lamp) FILTER (WHERE main_voltage = 0) AS dropout_lamps,
       (count(*) FILTER (WHERE main_voltage = 0))::DOUBLE / count(*) AS dropout_share
FROM readings WHERE main_voltage IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE main_voltage = 0) > 0
"""


# -- energy use from the cumulative counter ----------------------------------------------


def energy_daily(readings: DataFrame) -> DataFrame:
    """Per lamp and event date: energy used, as the growth of the cumulative energy counter.

    Readings are first reduced to one per (zone, lamp, event time), earliest upload. Each
    reading with an energy value is compared with the lamp's previous one: growth adds to
    the day of the later reading, a fall counts as a counter reset. The previous reading
    comes from exact positions within each lamp and a join on (lamp, position - 1), so a
    busy lamp's series spreads over many tasks instead of sitting in one window.
    """
    keys = ["zone_path", "lamp"]
    rows = earliest_upload(readings).where(F.col("energy").isNotNull()).select(*keys, "event_time", "energy")
    numbered = ordered_positions(rows, ["event_time"], keys, position="_pos")
    previous = numbered.select(*keys, (F.col("_pos") + 1).alias("_pos"), F.col("energy").alias("_previous"))
    paired = numbered.join(previous, [*keys, "_pos"], "left")
    delta = F.col("energy") - F.col("_previous")
    return paired.groupBy(*keys, F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.coalesce(F.sum(F.when(delta >= 0, delta)), F.lit(0)).cast("double").alias("energy_used"),
        F.count(F.when(delta < 0, 1)).alias("counter_resets"),
    )


def lamp_energy_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return energy_daily(tables.readings(spark, folder))


LAMP_ENERGY_DAILY_SQL = """
WITH d AS (SELECT * FROM readings
           QUALIFY row_number() OVER (PARTITION BY zone_path, lamp, event_time ORDER BY update_time NULLS LAST) = 1),
e AS (SELECT zone_path, lamp, event_time,
             energy - lag(energy) OVER (PARTITION BY zone_path, lamp ORDER BY event_time) AS delta
      FROM d WHERE energy IS NOT NULL)
SELECT zone_path, lamp, CAST(event_time AS DATE) AS event_date, count(*) AS reading_count,
       CAST(coalesce(sum(delta) FILTER (WHERE delta >= 0), 0) AS DOUBLE) AS energy_used,
       count(*) FILTER (WHERE delta < 0) AS counter_resets
FROM e GROUP BY 1, 2, 3
"""
