"""CSV store files, exports, snapshots, vendor payloads and run windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lampyris import schema
from lampyris.plans import exports
from lampyris.session import new_folder
from lampyris.sinks import csv_export, snapshot
from lampyris.sinks.files import write_files
from lampyris.sources import csv_store
from lampyris.sources.jdbc import slice_predicates
from tests import rows as R
from tests.conftest import norm, rows_of, ts


def awkward_readings(spark):
    return R.readings(
        spark,
        [
            dict(zone_path="A/B", lamp="01", event_time="2015-09-01 10:59:59", update_time="2015-09-01 11:00:00", main_voltage="230.0", running_hours=1234),
            dict(zone_path="A/B ", lamp="000123", event_time="2015-09-01 11:00:00", update_time=None, power_factor="0.900001"),
            dict(zone_path="Rue Sainte-Hélène", lamp='HW, "north"', event_time="2015-09-02 00:00:00", update_time="2015-09-02 00:00:00", temperature="-5.5"),
            dict(zone_path="Rue Sainte-Hélène", lamp='HW, "north"', event_time="2015-09-02 00:00:00", update_time="2015-09-02 00:00:00", temperature="-5.5"),
            dict(zone_path="A/B", lamp="late", event_time="2015-09-03 00:00:01", update_time="2015-09-03 00:00:01"),
        ],
    )


def test_range_export_reads_back_unchanged(spark):
    df = awkward_readings(spark)
    folder = new_folder(spark, "test-export")
    path = csv_export.write_range(df, folder, "2015-09-01 00:00:00", "2015-09-03 00:00:00")
    assert path.endswith("store-20150901000000-20150903000000")
    back = csv_export.read_range(spark, path)
    expected = df.where(F.col("event_time") <= ts("2015-09-03 00:00:00"))
    assert rows_of(back) == rows_of(expected)
    # A second export of the same range replaces the first.
    csv_export.write_range(df.limit(1), folder, "2015-09-01 00:00:00", "2015-09-03 00:00:00")
    assert csv_export.read_range(spark, path).count() == 1


def test_hourly_files_split_at_the_hour_and_replace_only_their_hour(spark):
    df = awkward_readings(spark)
    folder = new_folder(spark, "test-hourly")
    got = rows_of(csv_export.write_hourly(df, folder, "2015-09-02 00:00:00"))
    assert got == [
        ("store-20150901100000-20150901110000.csv", ts("2015-09-01 10:00:00"), 1),
        ("store-20150901110000-20150901120000.csv", ts("2015-09-01 11:00:00"), 1),
    ]
    # Rewriting with only the 11:00 row leaves the 10:00 file in place.
    csv_export.write_hourly(df.where(F.col("lamp") == "000123"), folder, "2015-09-02 00:00:00")
    assert [r[0] for r in rows_of(csv_export.written_hours(spark, folder))] == [g[0] for g in got]


def odd_texts(spark):
    """Readings whose lamp names a CSV file must quote, or tell from a missing one."""
    names = ["", "a\nb", "a\r\nb", "\r", 'say "x", y', " padded ", "\\", '"', "000123", "é,"]
    return R.readings(
        spark, [dict(zone_path="A/B", lamp=n, event_time=f"2015-09-01 {10 + i}:30:00", main_voltage=i) for i, n in enumerate(names)]
    )


def test_exports_keep_empty_texts_and_line_breaks(spark):
    df = odd_texts(spark)
    path = csv_export.write_range(df, new_folder(spark, "test-odd"), "2015-09-01 00:00:00", "2015-09-03 00:00:00")
    assert rows_of(csv_export.read_range(spark, path)) == rows_of(df)
    folder = new_folder(spark, "test-odd-hours")
    csv_export.write_hourly(df, folder, "2015-09-02 00:00:00")
    paths = [r["path"] for r in csv_store.list_files(spark, folder).collect()]
    assert len(paths) == 10 and rows_of(csv_store.read_files(spark, paths), df.columns) == rows_of(df)


def test_csv_store_reads_what_it_wrote(spark):
    devices = R.devices(spark, [(1, "A/B", "streetlight", ""), (2, "A/B", "streetlight", "a\nb"), (3, "A/B", "camera", "C")])
    root, end = new_folder(spark, "test-csv-store"), "2015-09-02 00:00:00"
    header = ",".join(h for h, _ in schema.CSV_COLUMNS)
    old = [
        ("x/store-20150901000000-20150902000000.csv", 1, header),
        ("x/store-20150901000000-20150902000000.csv", 2, "A/B,old,2015-09-01 10:10:00,,,,,,229.0,,"),
        ("x/store-20150901000000-20150902000000.csv", 3, "A/B,old,2015-09-01 10:10:00,,,,,,228.0,,"),
        ("x/store-20150801000000-20150802000000.csv", 1, header),
        ("x/store-20150801000000-20150802000000.csv", 2, "A/B,unread,2015-09-01 10:10:00,,,,,,1.0,,"),
    ]
    write_files(spark.createDataFrame(old, "file_name string, line_no int, line string"), root, "text", order=("line_no",))

    def run(*values):
        log = [(d, f"2015-09-01 {t}:00", "2015-09-01 23:30:00", "MainVoltage", v) for d, t, v in values]
        out = exports.ingest_csv_store(spark, R.log_values(spark, log), devices, root, end)
        return rows_of(out, ["file_name", "lamp", "main_voltage"])

    ten, eleven = "store-20150901100000-20150901110000.csv", "store-20150901110000-20150901120000.csv"
    assert run((1, "11:00", "230"), (2, "10:59", "231")) == [(ten, "a\nb", 231.0), (ten, "old", 229.0), (eleven, "", 230.0)]
    # The second run keeps what the first one wrote.
    assert run((1, "11:00", "5"), (1, "11:01", "6")) == [(ten, "a\nb", 231.0), (ten, "old", 229.0), (eleven, "", 230.0), (eleven, "", 6.0)]
    files = csv_store.list_files(spark, root).count()
    assert run((3, "10:00", "1")) == [] and csv_store.list_files(spark, root).count() == files


def test_store_files_by_name_interval(spark):
    names = ["09-10", "10-11", "11-12", "12-13"]
    paths = [f"c/store-20150601{a}0000-20150601{b}0000.csv" for a, b in (n.split("-") for n in names)]
    paths += ["c/store-20150601100000-20150601110000.csv.bak", "c/lights-20150601100000-20150601110000.csv", "c/notes.txt"]
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    chosen = csv_store.overlapping(csv_store.with_interval(files), "2015-06-01 10:00:00", "2015-06-01 12:00:00")
    assert sorted(r["path"] for r in chosen.collect()) == paths[1:3]


def test_store_lines_parse_quotes_nulls_and_leading_zeros(spark):
    header = ",".join(h for h, _ in schema.CSV_COLUMNS)
    lines = [
        ("f/store-20150601000000-20150601010000.csv", 1, header),
        ("f/store-20150601000000-20150601010000.csv", 2, '"HW, ""north""",000123,2015-06-01 00:10:00,,1.25,2287.5,,,230.0,,0.9'),
        ("f/store-20150601000000-20150601010000.csv", 3, ""),
        ("f/store-20150601000000-20150601010000.csv.bak", 2, "x,y,2015-06-01 00:10:00,,,,,,,,"),
    ]
    df = csv_store.parse_lines(spark.createDataFrame(lines, schema.EXPORT_LINES))
    r = df.collect()
    assert len(r) == 1
    r = r[0]
    assert (r["zone_path"], r["lamp"], r["update_time"]) == ('HW, "north"', "000123", None)
    assert str(r["temperature"]) == "1.3" and r["running_hours"] == 2288 and str(r["power_factor"]) == "0.900000"


def test_reading_only_overlapping_files(spark, tmp_path):
    header = ",".join(h for h, _ in schema.CSV_COLUMNS)
    files = {
        "store-20150901100000-20150901110000.csv": "A/B,01,2015-09-01 10:59:59,,,,,,230.0,,",
        "store-20150901110000-20150901120000.csv": "A/B,000123,2015-09-01 11:00:00,,,,,,231.0,,",
        "store-20150901110000-20150901120000.csv.bak": "A/B,bak,2015-09-01 11:00:00,,,,,,231.0,,",
    }
    for name, line in files.items():
        (tmp_path / name).write_text(header + "\n" + line + "\n", encoding="utf-8")
    got = csv_store.read_window(spark, str(tmp_path), "2015-09-01 11:00:00", "2015-09-01 12:00:00")
    assert [(r["lamp"], r["path"].rsplit("/", 1)[-1]) for r in got.collect()] == [
        ("000123", "store-20150901110000-20150901120000.csv")
    ]


def test_snapshot_replaces_the_previous_one(spark):
    df = awkward_readings(spark)
    root = new_folder(spark, "test-snapshots")
    first = snapshot.write_snapshot(df, root)
    second = snapshot.write_snapshot(df.limit(2), root)
    assert first != second and snapshot.current_snapshot(spark, root) == second
    assert snapshot.read_snapshot(spark, root).count() == 2


# Made-up vendor payloads for the test, including broken bodies.
PAYLOADS = [
    (1, "devices", 200, '[{"id":7,"name":"01","geoZoneNamesPath":"A/B","categoryStrId":"streetlight","idOnController":"c","lat":1.5},{"id":8,"name":12,"geoZoneNamesPath":"A/B","categoryStrId":"camera"}]'),
    (2, "log_values", 200, '[{"deviceId":7,"eventTime":"2015-06-01 10:00:00","updateTime":"2015-06-01 10:05:00","name":"Temperature","value":30,"status":"OK","extra":[1]}]'),
    (3, "log_values", 200, "[]"),
    (4, "log_values", 200, '[{"deviceId":7,"eventTime":"2015-06-01 10:00:00","upd'),
    (5, "log_values", 500, "<html>error</html>"),
    (6, "log_values", 504, None),
    (7, "devices", 200, '{"id":9}'),
]


def responses(spark, items=PAYLOADS, window=("2015-06-01 00:00:00", "2015-06-01 23:59:59")):
    rows = [(i, e, ts(window[0]), ts(window[1]), ts(window[1]), s, b) for i, e, s, b in items]
    return spark.createDataFrame(rows, schema.API_RESPONSES)


def test_sql_store_reads_in_closed_slices():
    preds = slice_predicates("2015-06-01 00:00:00", "2015-06-03 12:00:00", dt.timedelta(days=1))
    assert preds == [
        "event_time >= '2015-06-01 00:00:00' AND event_time < '2015-06-02 00:00:00'",
        "event_time >= '2015-06-02 00:00:00' AND event_time < '2015-06-03 00:00:00'",
        "event_time >= '2015-06-03 00:00:00' AND event_time <= '2015-06-03 12:00:00'",
    ]


def test_sliced_read_fetches_every_slice_once(spark):
    import json

    def fake_vendor(start, end):
        # A made-up vendor: one reading per hour, inclusive of both ends like a careless API.
        hours = int((end - start).total_seconds() // 3600)
        items = [
            {"deviceId": 1, "eventTime": (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"),
             "updateTime": (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), "name": "MainVoltage", "value": 230, "status": "OK"}
            for h in range(hours + 1)
        ]
        return [json.dumps(items)]

    from lampyris.sources.slices import read_sliced

    rows = read_sliced(spark, "2015-01-01 00:00:00", "2015-01-03 12:00:00", fake_vendor, parallelism=2)
    times = sorted(r["event_time"] for r in rows.collect())
    assert len(times) == 60 and len(set(times)) == 60
    assert times[0] == ts("2015-01-01 00:00:00") and times[-1] == ts("2015-01-03 11:00:00")


def test_canonical_projection_and_display(spark):
    from lampyris.operators.projection import DEVICE_FIELDS, canonical, display_mean

    raw = spark.createDataFrame([(7, "A/B", "streetlight", "c", "01", 1.5)], "id long, geoZoneNamesPath string, categoryStrId string, idOnController string, name string, lat double")
    assert canonical(raw, DEVICE_FIELDS).columns == ["device_id", "zone_path", "category", "id_on_controller", "lamp"]
    shown = spark.createDataFrame([(1234.56789,)], "m double").select(display_mean("m")).first()[0]
    assert shown == "1,234.568"


def test_enrich_full_join_shows_silent_lamps(spark):
    from lampyris.plans.ingest import enrich, for_devices

    devices = R.devices(spark, [(1, "A/B", "streetlight", "L1"), (2, "A/B", "streetlight", "L2")])
    log = R.log_values(spark, [(1, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30"), (9, "2015-06-01 10:00:00", "2015-06-01 11:00:00", "Temperature", "30")])
    full = enrich(log, devices, "full")
    assert sorted(r["device_id"] for r in full.where(F.col("field").isNull()).collect()) == [2]
    assert enrich(log, devices).count() == 1 and for_devices(log, devices).count() == 1


def test_store_lines_match_an_independent_csv_reader(spark, odd, tmp_path):
    import re

    import duckdb

    from lampyris.sources import tables

    lines = tables.export_lines(spark, odd)
    files = {}
    for r in lines.orderBy("path", "line_no").collect():
        files.setdefault(r["path"], []).append(r["line"])
    pattern = re.compile(r"^store-\d{14}-\d{14}\.csv$")
    con = duckdb.connect()
    expected = []
    scales = {"Temperature": (4, 1), "Energy": (8, 1), "Current": (6, 2), "MainVoltage": (7, 1), "MeteredPower": (5, 1), "PowerFactor": (7, 6)}

    def number(column):
        if column == "RunningHoursLamp":
            return "CAST(round(CAST(RunningHoursLamp AS DECIMAL(38,12)), 0) AS INTEGER)"
        p, q = scales[column]
        return f"CAST(round(CAST({column} AS DECIMAL(38,12)), {q}) AS DECIMAL({p},{q}))"

    for i, (path, text) in enumerate(sorted(files.items())):
        if not pattern.match(path.rsplit("/", 1)[-1]):
            continue
        local = tmp_path / f"f{i}.csv"
        local.write_text("\n".join(text) + "\n", encoding="utf-8")
        casts = ", ".join(
            [f"'{path}' AS path", "geoZoneNamesPath", "name", "strptime(eventTime, '%Y-%m-%d %H:%M:%S')", "strptime(updateTime, '%Y-%m-%d %H:%M:%S')"]
            + [number(c) for c in ("Temperature", "RunningHoursLamp", "Energy", "Current", "MainVoltage", "MeteredPower", "PowerFactor")]
        )
        expected += con.execute(
            f"SELECT {casts} FROM read_csv('{local}', header=true, all_varchar=true, quote='\"', escape='\"', delim=',')"
        ).fetchall()
    got = csv_store.parse_lines(lines)
    assert rows_of(got) == sorted((tuple(norm(v) for v in r) for r in expected), key=repr)


def test_sliced_read_fails_on_a_broken_slice(spark):
    import pytest

    from lampyris.sources.slices import read_sliced

    def broken_vendor(start, end):
        # A made-up vendor whose second day answers with an error page.
        return ["<html>502</html>"] if start.day == 2 else ["[]"]

    with pytest.raises(Exception, match="failed"):
        read_sliced(spark, "2015-01-01 00:00:00", "2015-01-03 00:00:00", broken_vendor, parallelism=2).collect()


def test_sql_store_reads_each_slice_as_its_own_query(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from lampyris.sources.jdbc import JdbcStore

    seen = {}

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        seen.update(url=url, table=table, predicates=predicates, properties=properties)
        return "rows"

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # Made-up connection details for the test; no database is contacted.
    store = JdbcStore(spark, "jdbc:example://telemetry-db/lights", "readings", {"user": "reader"})
    assert store.read("2015-06-01 00:00:00", "2015-06-02 12:00:00") == "rows"
    assert seen["table"] == "readings" and seen["properties"] == {"user": "reader"}
    assert seen["predicates"] == [
        "event_time >= '2015-06-01 00:00:00' AND event_time < '2015-06-02 00:00:00'",
        "event_time >= '2015-06-02 00:00:00' AND event_time <= '2015-06-02 12:00:00'",
    ]


def test_hourly_export_reads_back_unchanged(spark, odd):
    from lampyris.sources import tables

    readings = tables.readings(spark, odd)
    folder = new_folder(spark, "test-hourly-roundtrip")
    written = csv_export.write_hourly(readings, folder, "2015-06-02 00:00:00")
    assert written.count() > 0
    back = csv_export.read_range(spark, folder)
    period = readings.where((F.col("event_time") >= ts("2015-06-01 00:00:00")) & (F.col("event_time") < ts("2015-06-02 00:00:00")))
    assert rows_of(back) == rows_of(period)
