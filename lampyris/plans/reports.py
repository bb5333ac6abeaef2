"""Zone reports: the fixed analyses a zone's operators open, each over one zone.

Every report filters the stored readings to one zone (matched exactly) and applies its
own saved filters before aggregating. Saved measure bounds are inclusive and drop rows
where the filtered measure is null, also when the report does not show that measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.operators import aggregates, boxplot, filters, trend
from lampyris.operators.pivot import to_long
from lampyris.operators.ranking import measure_order, rank_by_mean
from lampyris.plans.analytics import box_sql, trend_sql
from lampyris.session import ensure_checkpoint_dir
from lampyris.sources import tables

DEFAULT_ZONE = "Kestrel Bay/Harbour Ward"
# Saved event-time range of the all-averages report.
AVERAGES_RANGE = ("2015-03-22 00:00:00", "2016-01-05 23:59:59")
# Fixed order of the measures in the all-averages report.
MEASURE_ORDER = (
    "row_count",
    "main_voltage",
    "lamp_current",
    "power_factor",
    "metered_power",
    "temperature",
    "energy",
    "running_hours",
)
# Saved inclusive bounds of the reports' measure filters.
TEMPERATURE_BOUNDS = (19.6, 62.0)
POWER_FACTOR_BOUNDS = (0.896, 0.99985)
CURRENT_BOUNDS = (0.2, 2.75)
CURRENT_BOUNDS_WIDE = (0.0, 2.75)


def zone_rows(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return filters.in_zones(readings, [zone])


# -- all averages -------------------------------------------------------------------


def all_averages(readings: DataFrame, zone: str = DEFAULT_ZONE, start=AVERAGES_RANGE[0], end=AVERAGES_RANGE[1]) -> DataFrame:
    """Row count and the seven means per clock hour, one row per hour and measure."""
    rows = filters.in_range(zone_rows(readings, zone), start, end, closed=True)
    hourly = aggregates.hourly_averages(rows, ()).select(
        "hour_start",
        F.col("row_count").cast("double").alias("row_count"),
        *[F.col("avg_" + m).alias(m) for m in schema.METRIC_COLUMNS],
    )
    long = to_long(hourly, ("hour_start",), MEASURE_ORDER, "measure", "value")
    return measure_order(long, MEASURE_ORDER).select("hour_start", "measure", "measure_order", "value")


def report_all_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    return all_averages(tables.readings(spark, folder))


def _zone_sql(zone: str = DEFAULT_ZONE) -> str:
    return "SELECT * FROM readings WHERE zone_path = '" + zone.replace("'", "''") + "'"


REPORT_ALL_AVERAGES_SQL = (
    "WITH h AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*)::DOUBLE AS row_count, "
    + ", ".join(f"sum({m})::DOUBLE / count({m}) AS {m}" for m in schema.METRIC_COLUMNS)
    + f" FROM ({_zone_sql()}) WHERE event_time BETWEEN TIMESTAMP '{AVERAGES_RANGE[0]}' AND TIMESTAMP '{AVERAGES_RANGE[1]}' GROUP BY 1) "
    + " UNION ALL ".join(
        f"SELECT hour_start, '{m}' AS measure, {i} AS measure_order, {m} AS value FROM h"
        for i, m in enumerate(MEASURE_ORDER, start=1)
    )
)


# -- series and hour-of-day profiles --------------------------------------------------


def lamp_series(readings: DataFrame, metric: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Mean of one metric per lamp and clock hour."""
    return aggregates.hourly_series(zone_rows(readings, zone), metric, ("lamp",))


def _series_sql(metric: str) -> str:
    return (
        f"SELECT lamp, date_trunc('hour', event_time) AS hour_start, sum({metric})::DOUBLE / count({metric}) AS mean_value "
        f"FROM ({_zone_sql()}) GROUP BY 1, 2"
    )


def report_current_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return lamp_series(tables.readings(spark, folder), "lamp_current")


def report_power_factor_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return lamp_series(tables.readings(spark, folder), "power_factor")


def report_power_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return lamp_series(tables.readings(spark, folder), "metered_power")


def report_temperature_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return lamp_series(tables.readings(spark, folder), "temperature")


def report_voltage_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return lamp_series(tables.readings(spark, folder), "main_voltage")


REPORT_CURRENT_SERIES_SQL = _series_sql("lamp_current")
REPORT_POWER_FACTOR_SERIES_SQL = _series_sql("power_factor")
REPORT_POWER_SERIES_SQL = _series_sql("metered_power")
REPORT_TEMPERATURE_SERIES_SQL = _series_sql("temperature")
REPORT_VOLTAGE_SERIES_SQL = _series_sql("main_voltage")


def hour_of_day_means(readings: DataFrame, metric: str, by=(), zone: str = DEFAULT_ZONE) -> DataFrame:
    """Mean of one metric per hour of day, optionally per lamp."""
    rows = zone_rows(readings, zone)
    return rows.groupBy(*by, F.hour("event_time").alias("hour_of_day")).agg(
        aggregates.exact_mean(metric).alias("mean_value")
    )


def report_temperature_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return hour_of_day_means(tables.readings(spark, folder), "temperature")


def report_voltage_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return hour_of_day_means(tables.readings(spark, folder), "main_voltage", ("lamp",))


REPORT_TEMPERATURE_BY_HOUR_SQL = (
    "SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, sum(temperature)::DOUBLE / count(temperature) AS mean_value "
    f"FROM ({_zone_sql()}) GROUP BY 1"
)
REPORT_VOLTAGE_BY_HOUR_SQL = (
    "SELECT lamp, CAST(hour(event_time) AS INTEGER) AS hour_of_day, sum(main_voltage)::DOUBLE / count(main_voltage) AS mean_value "
    f"FROM ({_zone_sql()}) GROUP BY 1, 2"
)


# -- box plots and spreads -------------------------------------------------------------


def temperature_box(readings: DataFrame, zone: str = DEFAULT_ZONE, bounds=TEMPERATURE_BOUNDS) -> DataFrame:
    """Box plot of temperature per lamp within the saved temperature bounds."""
    rows = filters.in_bounds(zone_rows(readings, zone), "temperature", *bounds)
    return boxplot.box_stats(rows, "temperature", ("lamp",), distinct=True)


def report_temperature_box_job(spark: SparkSession, folder: str) -> DataFrame:
    return temperature_box(tables.readings(spark, folder))


REPORT_TEMPERATURE_BOX_SQL = box_sql(
    f"SELECT lamp, temperature::DOUBLE AS v FROM ({_zone_sql()}) WHERE temperature BETWEEN {TEMPERATURE_BOUNDS[0]} AND {TEMPERATURE_BOUNDS[1]}",
    "lamp",
)


def metric_spread(
    readings: DataFrame, metric: str, zone: str = DEFAULT_ZONE, bound_on: str = "power_factor", bounds=POWER_FACTOR_BOUNDS
) -> DataFrame:
    """Per lamp: box plot over distinct values, mean and deviation over all values, and rank by mean."""
    rows = filters.in_bounds(zone_rows(readings, zone), bound_on, *bounds).where(F.col(metric).isNotNull())
    box = boxplot.box_stats(rows, metric, ("lamp",), distinct=True)
    spread = aggregates.metric_spread(rows, metric, ("lamp",))
    ranked = rank_by_mean(spread, "mean_value", (), "lamp", "lamp_rank")
    return box.join(ranked, "lamp").select(
        "lamp", *boxplot.BOX_COLUMNS, "mean_value", "stddev_value", "lamp_rank"
    )


def report_power_factor_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_spread(tables.readings(spark, folder), "power_factor")


def report_power_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_spread(tables.readings(spark, folder), "metered_power")


def report_voltage_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_spread(tables.readings(spark, folder), "main_voltage")


def _spread_sql(metric: str) -> str:
    rows = (
        f"SELECT * FROM ({_zone_sql()}) WHERE power_factor BETWEEN {POWER_FACTOR_BOUNDS[0]} AND {POWER_FACTOR_BOUNDS[1]} "
        f"AND {metric} IS NOT NULL"
    )
    return f"""
WITH b AS ({box_sql(f"SELECT lamp, {metric}::DOUBLE AS v FROM ({rows})", "lamp")}),
s AS (SELECT lamp, sum({metric})::DOUBLE / count({metric}) AS mean_value, stddev_samp({metric}::DOUBLE) AS stddev_value
      FROM ({rows}) GROUP BY lamp)
SELECT lamp, n_points, median, lower_hinge, upper_hinge, lower_whisker, upper_whisker, outlier_count, mean_value, stddev_value,
       CAST(row_number() OVER (ORDER BY round(mean_value, 6) NULLS FIRST, lamp) AS INTEGER) AS lamp_rank
FROM b JOIN s USING (lamp)
"""


REPORT_POWER_FACTOR_SPREAD_SQL = _spread_sql("power_factor")
REPORT_POWER_SPREAD_SQL = _spread_sql("metered_power")
REPORT_VOLTAGE_SPREAD_SQL = _spread_sql("main_voltage")


# -- scatter reports -------------------------------------------------------------------


def scatter(
    readings: DataFrame,
    x: str,
    y: str,
    zone: str = DEFAULT_ZONE,
    bounds=CURRENT_BOUNDS,
    rank_by: str | None = "main_voltage",
) -> DataFrame:
    """Distinct (lamp, x, y) points under the current filter, with lamps ranked by a mean."""
    rows = filters.in_bounds(zone_rows(readings, zone), "lamp_current", *bounds)
    pts = aggregates.points(rows, ("lamp",), (x, y))
    if rank_by is None:
        return pts
    plotted = pts.select("lamp").distinct()
    means = aggregates.lamp_means(rows.join(plotted, "lamp", "left_semi"), rank_by, ("lamp",))
    ranked = rank_by_mean(means, "mean_value", (), "lamp", "lamp_rank")
    return pts.join(ranked.select("lamp", "lamp_rank"), "lamp")


def report_temp_vs_current_job(spark: SparkSession, folder: str) -> DataFrame:
    return scatter(tables.readings(spark, folder), "temperature", "lamp_current").select(
        "lamp", "temperature", "lamp_current", "lamp_rank"
    )


def report_temp_vs_voltage_job(spark: SparkSession, folder: str) -> DataFrame:
    return scatter(tables.readings(spark, folder), "temperature", "main_voltage").select(
        "lamp", "temperature", "main_voltage", "lamp_rank"
    )


def report_voltage_vs_current_job(spark: SparkSession, folder: str) -> DataFrame:
    return scatter(
        tables.readings(spark, folder), "lamp_current", "main_voltage", bounds=CURRENT_BOUNDS_WIDE, rank_by=None
    ).select("lamp", "lamp_current", "main_voltage")


def temp_vs_power(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Power-on-temperature scatter with each lamp's line and 95% band, lamps ranked by mean voltage."""
    pts = scatter(readings, "temperature", "metered_power", zone)
    bands = trend.trend_bands(pts, "temperature", "metered_power", ("lamp",))
    return bands.select(
        "lamp", "temperature", "metered_power", "lamp_rank", "n_points", "slope", "intercept", "r2",
        "fitted", "band_low", "band_high",
    )


def report_temp_vs_power_job(spark: SparkSession, folder: str) -> DataFrame:
    return temp_vs_power(tables.readings(spark, folder))


def _scatter_rows_sql(bounds=CURRENT_BOUNDS) -> str:
    return f"SELECT * FROM ({_zone_sql()}) WHERE lamp_current BETWEEN {bounds[0]} AND {bounds[1]}"


def _scatter_sql(x: str, y: str) -> str:
    rows = _scatter_rows_sql()
    return f"""
WITH p AS (SELECT DISTINCT lamp, {x}::DOUBLE AS {x}, {y}::DOUBLE AS {y} FROM ({rows}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
m AS (SELECT lamp, sum(main_voltage)::DOUBLE / count(main_voltage) AS mean_value FROM ({rows})
      WHERE lamp IN (SELECT lamp FROM p) GROUP BY lamp),
r AS (SELECT lamp, CAST(row_number() OVER (ORDER BY round(mean_value, 6) NULLS FIRST, lamp) AS INTEGER) AS lamp_rank FROM m)
SELECT p.*, lamp_rank FROM p JOIN r USING (lamp)
"""


REPORT_TEMP_VS_CURRENT_SQL = _scatter_sql("temperature", "lamp_current")
REPORT_TEMP_VS_VOLTAGE_SQL = _scatter_sql("temperature", "main_voltage")
REPORT_VOLTAGE_VS_CURRENT_SQL = (
    f"SELECT DISTINCT lamp, lamp_current::DOUBLE AS lamp_current, main_voltage::DOUBLE AS main_voltage "
    f"FROM ({_scatter_rows_sql(CURRENT_BOUNDS_WIDE)}) WHERE lamp_current IS NOT NULL AND main_voltage IS NOT NULL"
)
REPORT_TEMP_VS_POWER_SQL = f"""
WITH s AS ({_scatter_sql("temperature", "metered_power")}),
t AS ({trend_sql("SELECT lamp, temperature, metered_power FROM s", "lamp", "temperature", "metered_power")})
SELECT t.lamp, t.temperature, t.metered_power, s.lamp_rank, n_points, slope, intercept, r2, fitted,
       fitted - half AS band_low, fitted + half AS band_high
FROM t JOIN s USING (lamp, temperature, metered_power)
"""


# -- dashboard -------------------------------------------------------------------------


def zone_dashboard(readings: DataFrame, zone: str = DEFAULT_ZONE) -> dict[str, DataFrame]:
    """One zone's dashboard: hourly averages, power spread and the voltage-current scatter.

    The zone's rows are filtered once and checkpointed to the shared folder, and all three
    panels read that copy; nothing stays cached after the panels are consumed.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    rows = zone_rows(readings, zone).checkpoint()
    return {
        "all_averages": all_averages(rows, zone),
        "power_spread": metric_spread(rows, "metered_power", zone),
        "voltage_vs_current": scatter(rows, "lamp_current", "main_voltage", zone, CURRENT_BOUNDS_WIDE, rank_by=None),
    }


def zone_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three dashboard panels as one table, each row tagged with its panel."""
    panels = zone_dashboard(tables.readings(spark, folder))
    frames = [df.withColumn("panel", F.lit(name)) for name, df in panels.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.select("panel", *[c for c in out.columns if c != "panel"])


# The columns of every panel in one table; a panel's rows are null in the others' columns.
PANEL_COLUMNS = (
    "panel string, hour_start timestamp_ntz, measure string, measure_order int, value double, lamp string, n_points bigint, "
    "median double, lower_hinge double, upper_hinge double, lower_whisker double, upper_whisker double, outlier_count bigint, "
    "mean_value double, stddev_value double, lamp_rank int, lamp_current double, main_voltage double"
)
PANEL_NAMES = {"all_averages": "all_averages", "power_spread": "power_by_lamp", "voltage_vs_current": "voltage_vs_current"}


def dashboard_panels(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One zone's dashboard as a single table with the same columns whatever panels have rows."""
    columns = [c.strip().split(" ") for c in PANEL_COLUMNS.split(",")]
    out = None
    for name, rows in zone_dashboard(readings, zone).items():
        rows = rows.withColumn("panel", F.lit(PANEL_NAMES[name]))
        panel = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns])
        out = panel if out is None else out.unionByName(panel)
    return out


def zone_dashboard_panels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default zone's dashboard with fixed columns for each panel."""
    return dashboard_panels(tables.readings(spark, folder))


ZONE_DASHBOARD_PANELS_SQL = f"""
SELECT 'all_averages' AS panel, * FROM ({REPORT_ALL_AVERAGES_SQL})
UNION ALL BY NAME SELECT 'power_by_lamp' AS panel, * FROM ({REPORT_POWER_SPREAD_SQL})
UNION ALL BY NAME SELECT 'voltage_vs_current' AS panel, * FROM ({REPORT_VOLTAGE_VS_CURRENT_SQL})
"""
