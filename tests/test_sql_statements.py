"""Each job over the given tables against its SQL statement, run by DuckDB."""

from __future__ import annotations

import pytest

from lampyris.plans import analytics, streams
from tests.conftest import rows_of


def test_dedup_keeps_every_key_once(spark, odd):
    from lampyris.sources import tables

    out = analytics.dedup_readings_job(spark, odd)
    keys = out.select("zone_path", "lamp", "event_time")
    assert keys.count() == keys.distinct().count() == tables.readings(spark, odd).select("zone_path", "lamp", "event_time").distinct().count()
    assert out.exceptAll(tables.readings(spark, odd)).count() == 0


def test_approximate_profile_is_within_its_bounds(spark, odd):
    from pyspark.sql import functions as F

    from lampyris.sources import tables

    exact = {r["column_name"]: r for r in analytics.column_profile_job(spark, odd).collect()}
    for r in analytics.column_profile_approx_job(spark, odd).collect():
        e = exact[r["column_name"]]
        assert (r["row_count"], r["non_null_count"], r["min_value"], r["max_value"]) == (
            e["row_count"], e["non_null_count"], e["min_value"], e["max_value"])
        assert abs(r["distinct_count"] - e["distinct_count"]) <= 0.05 * e["distinct_count"]
        if r["median_value"] is None:
            continue
        column = r["column_name"]
        values = tables.readings(spark, odd).select(F.col(column).cast("double").alias("v")).where("v is not null")
        below = values.where(F.col("v") < r["median_value"]).count()
        through = values.where(F.col("v") <= r["median_value"]).count()
        n, middle = e["non_null_count"], (e["non_null_count"] + 1) / 2
        assert below + 1 - 0.01 * n <= middle <= through + 0.01 * n


def test_late_dedup_stream_emits_each_key_once(spark, odd):
    from lampyris.sources import tables

    out = streams.stream_late_dedup_job(spark, odd)
    keys = tables.readings(spark, odd).select("zone_path", "lamp", "event_time").distinct()
    assert out.count() == keys.count() == out.select("zone_path", "lamp", "event_time").distinct().count()
    assert out.exceptAll(tables.readings(spark, odd)).count() == 0
