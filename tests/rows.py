"""Builders of small telemetry tables for tests; every row they build is made up."""

from __future__ import annotations

from lampyris import schema
from tests.conftest import dec, ts


def readings(spark, rows):
    """Readings from dicts holding any subset of the columns; times and decimals as text."""
    out = []
    for r in rows:
        row = []
        for f in schema.READINGS.fields:
            v = r.get(f.name)
            if v is not None and f.name in ("event_time", "update_time"):
                v = ts(v)
            elif v is not None and f.name in schema.METRIC_COLUMNS and f.name != "running_hours":
                v = dec(str(v))
            row.append(v)
        out.append(tuple(row))
    return spark.createDataFrame(out, schema.READINGS)


def devices(spark, rows):
    """Devices from (device_id, zone_path, category, lamp) tuples."""
    return spark.createDataFrame([(d, z, c, f"ctl-{d}", lamp) for d, z, c, lamp in rows], schema.DEVICES)


def log_values(spark, rows):
    """Log values from (device_id, event_time, update_time, field, value) tuples."""
    out = [(d, ts(e), None if u is None else ts(u), f, v, "OK") for d, e, u, f, v in rows]
    return spark.createDataFrame(out, schema.LOG_VALUES)
