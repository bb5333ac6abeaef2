"""Pivot, merge and the ingest jobs on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lampyris.operators.pivot import to_long
from lampyris.plans import corrections, ingest
from tests import rows as R
from tests.conftest import rows_of, ts

ZONE = "A/B"


@pytest.fixture()
def fleet(spark):
    return R.devices(
        spark,
        [
            (1, ZONE, "streetlight", "L1"),
            (2, ZONE, "streetlight", "L2"),
            (3, ZONE, "camera", "C3"),
            (4, "A/B/C", "streetlight", "000123"),
            (5, "A/BC", "streetlight", "L5"),
            (6, ZONE, "streetlight", None),
            (7, ZONE, "streetlight", "L1"),  # a replacement sharing lamp name and zone
        ],
    )


def wide(df):
    return rows_of(df, ["zone_path", "lamp", "event_time", "update_time", "temperature", "main_voltage"])


def test_sparse_pivot_repeats_and_conflicts(spark, fleet):
    log = R.log_values(
        spark,
        [
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30"),
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "MainVoltage", "230"),
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "MainVoltage", "230"),
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "MainVoltage", " 231 "),
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30"),
        ],
    )
    out = ingest.pivot_log_values(log, fleet)
    assert out.count() == 1
    r = out.first()
    assert float(r["temperature"]) == 30.0 and float(r["main_voltage"]) == 231.0
    assert all(r[c] is None for c in ("running_hours", "energy", "lamp_current", "metered_power", "power_factor"))


def test_pivot_drops_what_cannot_be_ingested(spark, fleet):
    log = R.log_values(
        spark,
        [
            (3, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30"),  # camera
            (99, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30"),  # unknown id
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", None),
            (1, "2015-06-01 10:00:00", None, "Temperature", "30"),
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "temperature", "30"),  # wrong case
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "n/a"),
            (6, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30"),  # no lamp name
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "LampLevel", "50"),
        ],
    )
    assert ingest.pivot_log_values(log, fleet).count() == 0


def test_types_round_and_overflow_to_null(spark, fleet):
    log = R.log_values(
        spark,
        [
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "RunningHoursLamp", "2.5"),
            (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "0.25"),
            (2, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "1000"),
        ],
    )
    got = {r["lamp"]: r for r in ingest.pivot_log_values(log, fleet).collect()}
    assert got["L1"]["running_hours"] == 3 and str(got["L1"]["temperature"]) == "0.3"
    assert got["L2"]["temperature"] is None


def test_unpivot_then_pivot_restores_values(spark, odd):
    from lampyris import schema
    from lampyris.sources import tables

    readings = tables.readings(spark, odd)
    ids = ["zone_path", "lamp", "event_time", "update_time"]
    long = to_long(readings).where(F.col("value").isNotNull())
    back = long.groupBy(ids).pivot("measure", list(schema.METRIC_COLUMNS)).agg(F.max("value"))
    cols = ids + list(schema.METRIC_COLUMNS)
    original = readings.select(*ids, *[F.col(c).cast("double").alias(c) for c in schema.METRIC_COLUMNS])
    original = original.where(F.coalesce(*[F.col(c) for c in schema.METRIC_COLUMNS]).isNotNull())
    assert set(rows_of(back, cols)) == set(rows_of(original, cols))


def test_backfill_ranges(spark):
    assert ingest.backfill_range(None, "2015-03-01 00:00:00") == (ts("2015-01-01 00:00:00"), ts("2015-03-01 00:00:00"))
    assert ingest.backfill_range("2015-03-01 00:00:00", None, now="2015-03-02 10:20:30")[1] == ts("2015-03-02 10:00:00")
    with pytest.raises(ValueError):
        ingest.backfill_range("2015-03-02 00:00:00", "2015-03-01 00:00:00")


def test_merge_counts_of_a_window(spark, fleet):
    stored = R.readings(spark, [dict(zone_path=ZONE, lamp="L1", event_time="2015-06-01 10:00:00", update_time="2015-06-01 10:30:00")])
    log = R.log_values(
        spark,
        [
            (1, "2015-06-01 10:00:00", "2015-06-01 10:10:00", "Temperature", "31"),
            (1, "2015-06-01 10:00:00", "2015-06-01 10:10:00", "Temperature", "n/a"),
            (2, "2015-06-01 11:00:00", "2015-06-01 11:10:00", "Temperature", "31"),
            (3, "2015-06-01 11:00:00", "2015-06-01 11:10:00", "Temperature", "31"),
        ],
    )
    r = ingest.merge_counts(log, fleet, stored, "2015-06-01 00:00:00", "2015-06-02 00:00:00").first()
    assert r.asDict() == dict(fetched_rows=3, new_rows=2, stored_rows=1, merged_rows=3, kept_rows=2)


def test_rejected_and_kept_rows_are_exactly_the_input(spark, odd):
    from lampyris import schema
    from lampyris.plans import quality
    from lampyris.sources import tables

    log, devices = tables.log_values(spark, odd), tables.devices(spark, odd)
    reasons = quality.reject_reason(log, devices)
    kept = ingest.kept_rows(ingest.fetched_rows(log, devices)).select(*schema.LOG_COLUMNS)
    rejected = quality.ingest_rejects(log, devices).select(*schema.LOG_COLUMNS)
    assert reasons.count() == log.count()
    assert kept.unionAll(rejected).exceptAll(log).count() == 0
    assert log.exceptAll(kept.unionAll(rejected)).count() == 0


def test_rows_a_task_groups_do_not_grow_with_the_log(spark, fleet, monkeypatch):
    monkeypatch.setattr(ingest, "PARTITION_ROWS", 50)
    times = [f"2015-06-{d:02d} {h:02d}:00:00" for d in range(1, 21) for h in range(24)]
    log = R.log_values(spark, [(1, t, t, "Temperature", "30") for t in times])
    stored = ingest.pivot_log_values(log, fleet)
    for grouped, expected in ((stored, 480), (corrections.corrected(log, fleet, stored), 480)):
        sizes = [r["count"] for r in grouped.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == expected and max(sizes) < 150
