"""CSV exports of readings in the store-file layout: one range dataset, or hourly files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.functions.times import (
    COMPACT,
    as_datetime,
    compact_label,
    compact_stamp,
    floor_hour,
    ntz,
    parse_strict,
    plus_seconds,
    text_stamp,
)
from lampyris.operators import filters
from lampyris.sinks.files import write_files
from lampyris.sources.csv_store import CSV_OPTIONS, FILE_OPTIONS, RAW, list_files, read_files, typed

WRITE_OPTIONS = {**CSV_OPTIONS, "header": "true", "quoteAll": "false", "lineSep": "\n"}


def as_text(readings: DataFrame, keep=()) -> DataFrame:
    """Readings as text columns named by the CSV header, times as yyyy-MM-dd HH:mm:ss."""
    columns = list(keep)
    for header, column in schema.CSV_COLUMNS:
        if column in ("event_time", "update_time"):
            columns.append(text_stamp(column).alias(header))
        else:
            columns.append(F.col(column).cast("string").alias(header))
    return readings.select(*columns)


def range_name(start, end) -> str:
    return f"store-{compact_label(start)}-{compact_label(end)}"


def write_range(readings: DataFrame, folder: str, start, end) -> str:
    """Write readings with ``start <= event_time <= end`` as one headed CSV dataset.

    The dataset is named by its range and replaces an earlier export of the same range.
    Returns its path.
    """
    path = f"{folder.rstrip('/')}/{range_name(start, end)}"
    rows = filters.in_range(readings, start, end, closed=True)
    as_text(rows).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_range(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported dataset back as typed readings."""
    raw = spark.read.schema(RAW).options(**FILE_OPTIONS).csv(path)
    return typed(raw)


def hour_files(readings: DataFrame) -> DataFrame:
    """Readings with ``file_name``, the name of their clock hour's file."""
    hour = floor_hour("event_time")
    name = F.concat(F.lit("store-"), compact_stamp(hour), F.lit("-"), compact_stamp(plus_seconds(hour, 3600)), F.lit(".csv"))
    return readings.withColumn("file_name", name)


def write_hour_files(readings: DataFrame, folder: str) -> None:
    """Write each clock hour that has readings as one headed CSV file, ``store-<start>-<end>.csv``."""
    write_files(as_text(hour_files(readings), keep=("file_name",)), folder, "csv", **WRITE_OPTIONS)


def write_hourly(readings: DataFrame, folder: str, end, hours: int = 24) -> DataFrame:
    """Write ``[end - hours, end)`` as one headed CSV file per non-empty clock hour.

    Rewriting an hour replaces only that hour's file, and empty hours get no file. Returns
    one row per file written: file_name, hour_start and row_count, read back from the
    written files.
    """
    e = as_datetime(end)
    s = e - _dt.timedelta(hours=hours)
    write_hour_files(filters.in_range(readings, s, e, closed=False), folder)
    return written_hours(readings.sparkSession, folder, s, e)


def written_hours(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Files of an hourly export with their hour and row count, read from the files."""
    paths = [r["path"] for r in list_files(spark, folder).collect()]
    out = read_files(spark, paths, keep=("file_name",)).groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    stamp = F.regexp_extract("file_name", r"^store-(\d{14})-", 1)
    out = out.withColumn("hour_start", parse_strict(stamp, COMPACT))
    if start is not None:
        out = out.where(F.col("hour_start") >= ntz(start))
    if end is not None:
        out = out.where(F.col("hour_start") < ntz(end))
    return out.select("file_name", "hour_start", "row_count")
