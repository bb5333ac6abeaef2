"""Streaming jobs over the landed tables: late-data deduplication, hourly windows, the status board, power cuts.

Each job streams a table's files through a checkpointed query until every
file is consumed, then returns the result written by the query's sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lampyris import schema
from lampyris.plans.analytics import AVG_COLUMNS
from lampyris.plans.ingest import conform_sql
from lampyris.session import new_folder
from lampyris.sources import tables
from lampyris.streaming import power_cuts, status
from lampyris.streaming import readings as streams


def table_files(folder: str, name: str) -> str:
    """A pattern for a table's files that a stream can read, be the table one file or a folder of them.

    A stream's source must be a folder or a pattern; this pattern has one match.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_late_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored readings through late-data deduplication and read the result."""
    work = new_folder(spark, "dedup-stream")
    query = streams.run_dedup(spark, table_files(folder, "readings"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(schema.READINGS).parquet(f"{work}/out")


def stream_hourly_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored readings through hourly window averages and read the final windows."""
    work = new_folder(spark, "hourly-stream")
    query = streams.run_hourly(spark, table_files(folder, "readings"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return streams.current_windows(spark, f"{work}/out")


STREAM_HOURLY_AVERAGES_SQL = f"""
SELECT zone_path, date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS row_count, {AVG_COLUMNS}
FROM readings GROUP BY 1, 2, 3
"""


def stream_lamp_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed log values into the status board and read it."""
    work = new_folder(spark, "status-stream")
    devices = tables.devices(spark, folder)
    query = status.run_status(spark, table_files(folder, "log_values"), devices, f"{work}/board", f"{work}/checkpoint")
    query.awaitTermination()
    return status.read_status(spark, f"{work}/board")


def _last_sql(field: str, column: str, kind) -> str:
    value = conform_sql(f"CASE WHEN field = '{field}' THEN number END", kind)
    return f"max(struct_pack(e := event_time, u := update_time, v := {value})) FILTER (WHERE {value} IS NOT NULL) AS {column}"


_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
STREAM_LAMP_STATUS_SQL = f"""
WITH k AS (SELECT *, NULLIF(regexp_extract(value, '{_NUMBER}', 1), '')::DOUBLE AS number FROM log_values JOIN devices USING (device_id)
           WHERE category = 'streetlight' AND update_time IS NOT NULL AND field IN ({", ".join(f"'{f}'" for f in schema.METRIC_FIELDS)})),
m AS (SELECT device_id, zone_path, lamp, max(event_time) AS last_event_time,
             {", ".join(_last_sql(*m) for m in schema.METRICS)}
      FROM k WHERE number IS NOT NULL GROUP BY ALL)
SELECT device_id, zone_path, lamp, last_event_time, {", ".join(f"{c}.v AS {c}" for c in schema.METRIC_COLUMNS)} FROM m
"""


def stream_power_cuts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed log values into the log of voltage failures and read the power cuts."""
    work = new_folder(spark, "power-cut-stream")
    devices = tables.devices(spark, folder)
    query = power_cuts.run_reports(spark, table_files(folder, "log_values"), devices, f"{work}/reports", f"{work}/checkpoint")
    query.awaitTermination()
    return power_cuts.read_cuts(spark, f"{work}/reports")


STREAM_POWER_CUTS_SQL = f"""
WITH v AS (SELECT *, NULLIF(regexp_extract(value, '{_NUMBER}', 1), '')::DOUBLE AS number FROM log_values JOIN devices USING (device_id)
           WHERE category = 'streetlight' AND update_time IS NOT NULL AND field = 'MainVoltage'),
r AS (SELECT DISTINCT zone_path, device_id, event_time FROM v WHERE {conform_sql("number", schema.METRIC_TYPES["main_voltage"])} = 0),
b AS (SELECT *, event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE AS near FROM r WINDOW w AS (PARTITION BY zone_path ORDER BY event_time, device_id)),
c AS (SELECT *, count(*) FILTER (WHERE near IS NOT TRUE) OVER (PARTITION BY zone_path ORDER BY event_time, device_id) AS cut FROM b)
SELECT zone_path, min(event_time) AS cut_start, max(event_time) AS last_report, count(*) AS report_count, count(DISTINCT device_id) AS device_count
FROM c GROUP BY zone_path, cut
"""
