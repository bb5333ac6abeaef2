"""Row filters: device selection, metric selection, time ranges, zones and measure bounds."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.functions.times import ntz

STREETLIGHT = "streetlight"


def of_category(devices: DataFrame, category: str = STREETLIGHT) -> DataFrame:
    """Devices of one category, compared exactly."""
    return devices.where(F.col("category") == category)


def zone_under(root: str, column: str = "zone_path") -> Column:
    """True for a zone equal to ``root`` or below it: 'A/B' matches 'A/B' and 'A/B/C', not 'A/BC'."""
    c = F.col(column)
    return (c == root) | c.startswith(root + "/")


def under_zone(df: DataFrame, root: str | None, column: str = "zone_path") -> DataFrame:
    """Rows whose zone lies at or below ``root``; all rows when ``root`` is None."""
    return df if root is None else df.where(zone_under(root, column))


def only_metrics(log: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Log rows of the listed metric names, matched exactly."""
    return log.where(F.col("field").isin(list(fields)))


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(how="any", subset=list(columns))


def time_between(start, end, closed: bool = True, column: str = "event_time") -> Column:
    """``start <= t <= end`` when closed, ``start <= t < end`` when half-open."""
    t = F.col(column)
    upper = t <= ntz(end) if closed else t < ntz(end)
    return (t >= ntz(start)) & upper


def in_range(df: DataFrame, start, end, closed: bool = True, column: str = "event_time") -> DataFrame:
    return df.where(time_between(start, end, closed, column))


def in_zones(df: DataFrame, zones, column: str = "zone_path") -> DataFrame:
    """Rows of the listed zones, matched exactly (case and spaces count)."""
    if isinstance(zones, str):
        zones = [zones]
    return df.where(F.col(column).isin(list(zones)))


def in_bounds(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Inclusive bounds on a raw measure before aggregation; null values fail.

    A bound that the column's decimal type can hold is given in that type, so that the
    filter reaches the scan and skips row groups.
    """
    kind = df.schema[column].dataType

    def bound(value) -> Column:
        if isinstance(kind, T.DecimalType):
            exact = Decimal(str(value))
            whole = kind.precision - kind.scale
            if exact == round(exact, kind.scale) and abs(exact) < 10**whole:
                return F.lit(exact).cast(kind)
        return F.lit(value)

    return df.where(F.col(column).between(bound(lo), bound(hi)))
