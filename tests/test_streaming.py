"""Streaming jobs: incremental ingest with a restart, late-data dedup and hourly windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lampyris.operators import aggregates
from lampyris.session import new_folder
from lampyris.sources import tables
from lampyris.streaming import power_cuts, status
from lampyris.streaming import readings as streams
from tests import rows as R
from tests.conftest import rows_of, ts


def land(spark, df, files):
    """Land rows as ``files`` files in event-time order, one write after another, as arrivals come."""
    import time

    folder = new_folder(spark, "test-readings-landing")
    days = sorted(r[0] for r in df.select(F.to_date("event_time")).distinct().collect())
    step = -(-len(days) // files)
    for i in range(0, len(days), step):
        part = df.where(F.to_date("event_time").isin(days[i : i + step]))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


def test_hourly_stream_over_several_batches_equals_batch(spark, odd):
    readings = tables.readings(spark, odd)
    source = land(spark, readings, 4)
    work = new_folder(spark, "test-hourly-stream")
    query = streams.run_hourly(spark, source, f"{work}/out", f"{work}/ck")
    query.awaitTermination()
    stream = streams.current_windows(spark, f"{work}/out").withColumnRenamed("window_start", "hour_start").drop("window_end")
    batch = aggregates.hourly_averages(readings)
    assert rows_of(stream, batch.columns) == rows_of(batch)


def test_hourly_stream_with_one_file_per_trigger(spark, sf001):
    readings = tables.readings(spark, sf001)
    source = land(spark, readings, 3)
    work = new_folder(spark, "test-hourly-stream")
    stream = streams.hourly_stream(streams.readings_stream(spark, source, max_files_per_trigger=1))
    query = (
        stream.writeStream.foreachBatch(streams.upsert_batch(f"{work}/out"))
        .option("checkpointLocation", f"{work}/ck")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = spark.read.parquet(source).select(F.input_file_name()).distinct().count()
    assert landed >= 2
    assert spark.read.parquet(f"{work}/out").select("batch_id").distinct().count() == landed
    got = streams.current_windows(spark, f"{work}/out").withColumnRenamed("window_start", "hour_start").drop("window_end")
    batch = aggregates.hourly_averages(readings)
    assert rows_of(got, batch.columns) == rows_of(batch)


def test_compacted_windows_are_read_instead_of_their_batches(spark, monkeypatch):
    out = f'{new_folder(spark, "test-compaction")}/out'
    batches = [[("A", 1, 10), ("B", 1, 5)], [("A", 1, 11)], [("A", 2, 3)], [("B", 1, 6), ("A", 2, 4)]]

    def write(number):
        rows = [(zone, ts(f"2015-06-01 0{hour}:00:00"), n) for zone, hour, n in batches[number]]
        streams.upsert_batch(out)(spark.createDataFrame(rows, "zone_path string, window_start timestamp_ntz, row_count long"), number)

    def current():
        return rows_of(streams.current_windows(spark, out), ["zone_path", "row_count"])

    write(0)
    streams.compact_windows(spark, out)  # nothing but the newest batch
    assert current() == [("A", 10), ("B", 5)]
    write(1)
    write(2)
    with monkeypatch.context() as stopped:
        stopped.setattr(streams, "write_snapshot", lambda df, root, order: df.write.parquet(f"{root}/stopped-before-its-entry"))
        streams.compact_windows(spark, out)
    assert sorted(current()) == [("A", 3), ("A", 11), ("B", 5)]
    streams.compact_windows(spark, out)
    plan = streams.current_windows(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ > 1\)", plan)
    write(3)
    assert sorted(current()) == [("A", 4), ("A", 11), ("B", 6)]


def test_dedup_stream_across_batches(spark, odd):
    readings = tables.readings(spark, odd)
    doubled = readings.unionAll(readings)
    source = land(spark, doubled, 3)
    work = new_folder(spark, "test-dedup-stream")
    streams.run_dedup(spark, source, f"{work}/out", f"{work}/ck").awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    keys = readings.select("zone_path", "lamp", "event_time").distinct()
    assert out.count() == keys.count()
    assert out.select("zone_path", "lamp", "event_time").distinct().count() == keys.count()
    assert out.exceptAll(readings.select(*out.columns)).count() == 0
    assert out.where(F.col("zone_path").endswith(" ")).count() == readings.where(F.col("zone_path").endswith(" ")).select("zone_path", "lamp", "event_time").distinct().count()


def test_dedup_stream_restart_does_not_emit_a_key_twice(spark, sf001):
    readings = tables.readings(spark, sf001)
    source, work = new_folder(spark, "test-dedup-restart"), new_folder(spark, "test-dedup-restart-out")
    days = sorted(r[0] for r in readings.select(F.to_date("event_time")).distinct().collect())
    first = readings.where(F.to_date("event_time") <= days[len(days) // 2])
    first.coalesce(1).write.mode("append").parquet(source)
    streams.run_dedup(spark, source, f"{work}/out", f"{work}/ck").awaitTermination()
    # After the stop, the rest lands together with a repeat of the last day already seen.
    rest = readings.where(F.to_date("event_time") >= days[len(days) // 2])
    rest.coalesce(1).write.mode("append").parquet(source)
    streams.run_dedup(spark, source, f"{work}/out", f"{work}/ck").awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    keys = out.select("zone_path", "lamp", "event_time")
    assert keys.count() == keys.distinct().count() == readings.select("zone_path", "lamp", "event_time").distinct().count()


def test_windows_far_behind_the_newest_event_are_final(spark):
    source, work = new_folder(spark, "test-late-landing"), new_folder(spark, "test-late-out")
    early = R.readings(
        spark,
        [
            dict(zone_path="A/B", lamp="L1", event_time="2015-06-01 10:10:00", main_voltage="230"),
            dict(zone_path="A/B", lamp="L1", event_time="2015-06-05 10:10:00", main_voltage="231"),
        ],
    )
    early.coalesce(1).write.mode("append").parquet(source)
    streams.run_hourly(spark, source, f"{work}/out", f"{work}/ck").awaitTermination()
    # A row for 2015-06-01 10:00 arrives after the stream has seen 2015-06-05: it is too late.
    late = R.readings(spark, [dict(zone_path="A/B", lamp="L2", event_time="2015-06-01 10:20:00", main_voltage="100")])
    late.coalesce(1).write.mode("append").parquet(source)
    streams.run_hourly(spark, source, f"{work}/out", f"{work}/ck").awaitTermination()
    got = {str(r["window_start"]): (r["row_count"], r["avg_main_voltage"]) for r in streams.current_windows(spark, f"{work}/out").collect()}
    assert got == {"2015-06-01 10:00:00": (1, 230.0), "2015-06-05 10:00:00": (1, 231.0)}


def test_status_board_keeps_the_last_values_whatever_the_order_of_arrival(spark):
    devices = R.devices(spark, [(1, "A/B", "streetlight", None), (2, "A/B", "camera", "C")])
    values = [
        (1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "MainVoltage", "230"),
        (1, "2015-06-01 10:00:00", "2015-06-01 12:00:00", "MainVoltage", "228"),  # corrected
        (1, "2015-06-01 09:00:00", "2015-06-03 11:00:00", "Temperature", "20"),  # late, and the only one
        (1, "2015-06-02 10:00:00", "2015-06-02 11:00:00", "Temperature", "1000"),  # too wide
        (1, "2015-06-01 08:00:00", "2015-06-04 11:00:00", "MainVoltage", "1"),  # late
        (2, "2015-06-02 10:00:00", "2015-06-02 11:00:00", "MainVoltage", "230"),
    ]
    for order in (values, values[::-1]):
        landing, work = new_folder(spark, "test-status-landing"), new_folder(spark, "test-status")
        for part in (order[:3], order[3:] + order[:1]):  # the second run goes on where the first stopped
            R.log_values(spark, part).coalesce(1).write.mode("append").parquet(landing)
            status.run_status(spark, landing, devices, f"{work}/board", f"{work}/checkpoint").awaitTermination()
        board = status.read_status(spark, f"{work}/board")
        assert rows_of(board, ["device_id", "lamp", "last_event_time", "main_voltage", "temperature"]) == [
            (1, None, ts("2015-06-02 10:00:00"), 228.0, 20.0)
        ]


def test_late_reports_lengthen_and_join_power_cuts(spark):
    devices = R.devices(spark, [(1, "A", "streetlight", None), (2, "A", "streetlight", "L2"), (3, "A/B", "streetlight", "L3"), (4, "A", "camera", "C")])

    def report(device, time, volts="0.04"):
        return (device, f"2015-06-01 {time}:00", "2015-06-01 12:00:00", "MainVoltage", volts)

    landing, work = new_folder(spark, "test-cut-landing"), new_folder(spark, "test-cuts")

    def cuts_after(*values):
        R.log_values(spark, values).coalesce(1).write.mode("append").parquet(landing)
        power_cuts.run_reports(spark, landing, devices, f"{work}/reports", f"{work}/checkpoint").awaitTermination()
        found = power_cuts.read_cuts(spark, f"{work}/reports")
        return [(z, f"{a:%H:%M}", f"{b:%H:%M}", n, d) for z, a, b, n, d in rows_of(found)]

    first = [report(1, "10:00"), report(2, "10:30"), report(1, "11:01"), report(3, "10:00"), report(4, "10:45"), report(1, "10:45", "230")]
    assert cuts_after(*first) == [("A", "10:00", "10:30", 2, 2), ("A", "11:01", "11:01", 1, 1), ("A/B", "10:00", "10:00", 1, 1)]
    assert cuts_after(report(1, "10:45"), report(1, "10:00")) == [("A", "10:00", "11:01", 4, 2), ("A/B", "10:00", "10:00", 1, 1)]
