"""Bringing the stored readings up to what the logs now say.

The hourly ingest lets stored rows win, so values that were corrected or uploaded later than
the rest of their event never reach the store. The repair takes every metric by itself instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.functions.values import conform
from lampyris.operators import filters
from lampyris.operators.merge import union_all
from lampyris.plans.ingest import by_reading, fetched_rows, kept_rows
from lampyris.sinks.store import ParquetStore

STATE = ("update_time", *schema.METRIC_COLUMNS)


def corrected(log: DataFrame, devices: DataFrame, stored: DataFrame) -> DataFrame:
    """One reading for each key of the logs or the store, and whether it differs from what is stored.

    Each metric is the log value with the latest update time, then the greatest; where the logs
    have none, the stored value chosen in the same way. The update time is the latest of all the
    key's rows. A log value too wide for its column is left out.
    """
    values = kept_rows(fetched_rows(log, devices)).select(
        *schema.READING_KEY,
        "update_time",
        *[conform(F.when(F.col("field") == field, F.col("number")), kind).alias(column) for field, column, kind in schema.METRICS],
        F.lit(1).alias("_log"),
    )
    rows = by_reading(union_all([values, stored.withColumn("_log", F.lit(0))]), log.count() + stored.count())

    def latest(column: str):
        ranked = F.when(F.col(column).isNotNull(), F.struct("_log", "update_time", column))
        return F.max(ranked)[column].alias(column)

    merged = rows.groupBy(*schema.READING_KEY).agg(
        F.max("update_time").alias("update_time"),
        *[latest(column) for column in schema.METRIC_COLUMNS],
        F.count(F.when(F.col("_log") == 0, 1)).alias("_stored"),
        F.max(F.when(F.col("_log") == 0, F.struct(*STATE))).alias("_before"),
    )
    same = (F.col("_stored") == 1) & F.col("_before").eqNullSafe(F.struct(*STATE))
    return merged.select(*schema.READING_COLUMNS, (~same).alias("changed"))


def apply_corrections(log: DataFrame, devices: DataFrame, store: ParquetStore) -> list[_dt.date]:
    """Correct the whole store in one step and return the dates that changed; a second run changes none."""
    day = F.to_date("event_time").alias("day")
    changed = corrected(log, devices, store.read()).where("changed").select(day).distinct()
    days = sorted(r["day"] for r in changed.collect())  # at most one for each date of the store
    if days:
        start = _dt.datetime.combine(days[0], _dt.time())
        end = _dt.datetime.combine(days[-1], _dt.time(23, 59, 59, 999999))
        rows = filters.in_range(log, start, end)
        store.replace_days(corrected(rows, devices, store.read(start, end)).drop("changed"), days)
    return days
