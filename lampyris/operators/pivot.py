"""Reshaping between long log values and wide readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.functions.values import conform

PIVOT_KEY = ("zone_path", "lamp", "event_time", "update_time")


def to_wide(long: DataFrame, keys: Sequence[str] = PIVOT_KEY) -> DataFrame:
    """Long rows (keys, ``field``, ``number``) to one sparse wide row per key.

    Each metric is the greatest value among its rows, so repeated deliveries collapse,
    then rounded to the stored type. Keys whose rows carry no number at all give no row.
    One conditional aggregation replaces a chain of per-metric outer joins and plans a
    single shuffle on the key.
    """
    metrics = [
        F.max(F.when(F.col("field") == field, F.col("number"))).alias(column)
        for field, column, _ in schema.METRICS
    ]
    wide = long.groupBy(*keys).agg(F.count("number").alias("_numbers"), *metrics).where(F.col("_numbers") > 0)
    return wide.select(
        *keys,
        *[conform(column, dtype).alias(column) for _, column, dtype in schema.METRICS],
    )


def to_long(
    df: DataFrame,
    ids: Sequence[str] = ("zone_path", "lamp", "event_time", "update_time"),
    measures: Sequence[str] = schema.METRIC_COLUMNS,
    name: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and measure, value as a double, nulls kept."""
    typed = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return typed.unpivot(list(ids), list(measures), name, value)
