"""Physical plans: filters reach the scan, the pivot shuffles once, no Python runs in the jobs."""

from __future__ import annotations

import contextlib
import io

from lampyris.plans import analytics, ingest, quality, reports


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_range_reaches_the_parquet_scan(spark, sf001):
    text = plan(ingest.read_store_range_job(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(event_time" in text and "LessThanOrEqual(event_time" in text


def test_pivot_plans_one_shuffle_and_reads_only_needed_columns(spark, sf001):
    text = plan(ingest.pivot_log_values_job(spark, sf001), "simple")
    assert text.count("Exchange hashpartitioning") == 1
    scan = [line for line in text.splitlines() if "log_values.parquet" in line][0]
    assert "ReadSchema: struct<device_id:bigint,event_time:timestamp_ntz,update_time:timestamp_ntz,field:string,value:str" in scan
    assert "status" not in scan.split("ReadSchema")[1]
    assert text.count("regexp_extract") <= 2


def test_jobs_stay_on_the_jvm(spark, sf001):
    jobs = [
        ingest.pivot_log_values_job,
        analytics.lamp_box_plots_job,
        analytics.lamp_trend_bands_job,
        reports.report_power_spread_job,
        quality.ingest_rejects_job,
        quality.ignored_corrections_job,
    ]
    for job in jobs:
        text = plan(job(spark, sf001), "simple")
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in text, (job.__name__, python_node)


def test_order_statistics_never_gather_a_group_in_one_partition(spark, sf001):
    jobs = [analytics.lamp_box_plots_job, analytics.lamp_outliers_job, analytics.rank_lamps_job, analytics.lamp_energy_daily_job]
    for job in jobs:
        text = plan(job(spark, sf001), "simple")
        assert "SinglePartition" not in text, job.__name__
