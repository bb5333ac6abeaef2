"""Schemas of the telemetry tables and the catalogue of lamp metrics."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven lamp metrics the ingest keeps: vendor field name, readings column and
# stored type. Field names match exactly, case-sensitive.
METRICS = (
    ("Temperature", "temperature", T.DecimalType(4, 1)),
    ("RunningHoursLamp", "running_hours", T.IntegerType()),
    ("Energy", "energy", T.DecimalType(8, 1)),
    ("Current", "lamp_current", T.DecimalType(6, 2)),
    ("MainVoltage", "main_voltage", T.DecimalType(7, 1)),
    ("MeteredPower", "metered_power", T.DecimalType(5, 1)),
    ("PowerFactor", "power_factor", T.DecimalType(7, 6)),
)
METRIC_FIELDS = tuple(field for field, _, _ in METRICS)
METRIC_COLUMNS = tuple(column for _, column, _ in METRICS)
FIELD_TO_COLUMN = {field: column for field, column, _ in METRICS}
METRIC_TYPES = {column: dtype for _, column, dtype in METRICS}

# Logical key of a reading: one lamp's measurement at one event time.
READING_KEY = ("zone_path", "lamp", "event_time")

READINGS = T.StructType(
    [
        T.StructField("zone_path", T.StringType()),
        T.StructField("lamp", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("update_time", T.TimestampNTZType()),
    ]
    + [T.StructField(column, dtype) for _, column, dtype in METRICS]
)
READING_COLUMNS = tuple(READINGS.fieldNames())

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("zone_path", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("id_on_controller", T.StringType()),
        T.StructField("lamp", T.StringType()),
    ]
)

LOG_VALUES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("update_time", T.TimestampNTZType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
LOG_COLUMNS = tuple(LOG_VALUES.fieldNames())

# Log values as the archive keeps them: each once, with the time of its first arrival.
LANDED_VALUES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("update_time", T.TimestampNTZType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("window_from", T.TimestampNTZType()),
        T.StructField("window_to", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("from_arg", T.StringType()),
        T.StructField("to_arg", T.StringType()),
        T.StructField("dir_arg", T.StringType()),
    ]
)

DAYLIGHT = T.StructType([T.StructField("sunrise", T.TimestampNTZType()), T.StructField("sunset", T.TimestampNTZType())])

TABLES = {
    "devices": DEVICES,
    "log_values": LOG_VALUES,
    "readings": READINGS,
    "api_responses": API_RESPONSES,
    "export_lines": EXPORT_LINES,
    "run_requests": RUN_REQUESTS,
    "daylight": DAYLIGHT,
}

# Column names of the CSV store, in file order, and the readings column each holds.
CSV_COLUMNS = (
    ("geoZoneNamesPath", "zone_path"),
    ("name", "lamp"),
    ("eventTime", "event_time"),
    ("updateTime", "update_time"),
    ("Temperature", "temperature"),
    ("RunningHoursLamp", "running_hours"),
    ("Energy", "energy"),
    ("Current", "lamp_current"),
    ("MainVoltage", "main_voltage"),
    ("MeteredPower", "metered_power"),
    ("PowerFactor", "power_factor"),
)
