"""Inputs as they come: tables as one file or many, numbers as text, empty and missing folders."""

from __future__ import annotations

import pytest

from lampyris.functions.times import SLASHED, parse_strict
from lampyris.operators.filters import in_bounds
from lampyris.plans import quality, streams
from lampyris.sources import tables
from tests import rows
from tests.conftest import rows_of


def test_streams_read_a_folder_of_files_like_one_file(spark, sf001, tmp_path):
    tables.readings(spark, sf001).repartition(3).write.parquet(str(tmp_path / "readings.parquet"))
    for job in (streams.stream_late_dedup_job, streams.stream_hourly_averages_job):
        one, many = job(spark, sf001), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0
    assert rows_of(one) == rows_of(many)


def test_a_line_break_after_a_time_is_not_a_time(spark):
    texts = spark.createDataFrame([("2015/01/01 00:00:00",), ("2015/01/01 00:00:00\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_strict("t", SLASHED)).collect()] == [False, True]


def test_nothing_rejected_gives_an_empty_quarantine(spark, tmp_path):
    rows.devices(spark, [(1, "A/B", "streetlight", "L1")]).write.parquet(str(tmp_path / "devices.parquet"))
    good = [(1, "2015-01-01 00:00:00", "2015-01-01 00:01:00", "Energy", "5")]
    rows.log_values(spark, good).write.parquet(str(tmp_path / "log_values.parquet"))
    assert quality.ingest_rejects_job(spark, str(tmp_path)).collect() == []


def test_measure_bounds_reach_the_scan(spark, sf001):
    plan = in_bounds(tables.readings(spark, sf001), "power_factor", 0.5, 0.95)._jdf.queryExecution().executedPlan().toString()
    assert ">= 0.500000)" in plan and "<= 0.950000)" in plan and "cast(power_factor" not in plan


def test_an_unnamed_streetlight_with_usable_values_is_not_silent(spark):
    devices = rows.devices(spark, [(1, "A/B", "streetlight", None), (2, "A/B", "streetlight", "L2")])
    log = rows.log_values(spark, [(1, "2015-01-01 00:00:00", "2015-01-01 00:01:00", "Energy", "5")])
    silent = quality.silent_lamps(log, devices, "2015-01-01 00:00:00", "2015-01-02 00:00:00")
    assert [r.device_id for r in silent.collect()] == [2]
