"""Outages, burning hours and energy on small hand-made series; every row is made up."""

from __future__ import annotations

import datetime as dt

from lampyris import schema
from lampyris.plans import lighting
from tests import rows as R
from tests.conftest import rows_of, ts


def daylight(spark, *dates):
    """From 06:00 to 18:00 on each date."""
    return spark.createDataFrame([(ts(f"{d} 06:00:00"), ts(f"{d} 18:00:00")) for d in dates], schema.DAYLIGHT)


def test_outages_end_with_the_next_lit_reading_in_the_dark(spark):
    def reading(time, power, lamp="L"):
        return dict(zone_path="A", lamp=lamp, event_time=time, metered_power=power)

    readings = R.readings(
        spark,
        [
            reading("2015-06-01 19:00:00", 80),
            reading("2015-06-01 23:00:00", 0),
            reading("2015-06-02 12:00:00", 75),  # by daylight
            reading("2015-06-02 19:00:00", 0),
            reading("2015-06-02 20:00:00", 0),
            reading("2015-06-02 20:00:00", 75),  # the same event again, with power
            reading("2015-06-02 21:00:00", None),
            reading("2015-06-02 22:00:00", 0),
            reading("2015-06-02 23:00:00", 0, "other"),
        ],
    )
    found = lighting.outages(readings, daylight(spark, "2015-06-01", "2015-06-02"))
    assert rows_of(found, ["lamp", "out_since", "last_out", "restored_at", "reading_count"]) == [
        ("L", ts("2015-06-01 23:00:00"), ts("2015-06-02 19:00:00"), ts("2015-06-02 20:00:00"), 2),
        ("L", ts("2015-06-02 22:00:00"), ts("2015-06-02 22:00:00"), None, 1),
        ("other", ts("2015-06-02 23:00:00"), ts("2015-06-02 23:00:00"), None, 1),
    ]


def test_burning_hours_against_darkness(spark):
    series = [("01 09:00:00", 90), ("01 12:00:00", 100), ("02 12:00:00", 113), ("04 20:00:00", 113), ("05 01:00:00", 4)]
    readings = R.readings(spark, [dict(zone_path="A", lamp="L", event_time=f"2015-06-{t}", running_hours=h) for t, h in series])
    days = daylight(spark, *[f"2015-06-0{d}" for d in range(1, 5)])  # the last date has no daylight row
    found = lighting.burning_hours(readings, days)
    assert rows_of(found, ["event_date", "burned_hours", "dark_hours", "burning_by_day"]) == [
        (dt.datetime(2015, 6, 1), None, None, None),
        (dt.datetime(2015, 6, 2), 13, 12.0, True),
        (dt.datetime(2015, 6, 4), 0, 26.0, False),
        (dt.datetime(2015, 6, 5), None, 5.0, None),
    ]


def test_zone_energy_counts_devices_in_every_zone_above_them(spark):
    devices = R.devices(spark, [(1, "A/B", "streetlight", None), (2, "A", "streetlight", "L2"), (3, "A/B", "camera", "C"), (4, "/A", "streetlight", "L4")])
    upload = "2015-07-09 00:00:00"
    times = ["2015-06-01 10:00:00", "2015-06-02 10:00:00", "2015-06-03 10:00:00", "2015-07-01 10:00:00"]
    values = [(d, t, upload, "Energy", v) for d in (1, 3) for t, v in zip(times, ["10", "12.5", "1", "2"])]
    values += [(1, times[0], "2015-06-01 11:00:00", "Energy", "99"), (1, times[1], upload, "Energy", "1e9"), (2, times[0], upload, "Energy", "5")]
    values += [(4, t, upload, "Energy", "7") for t in times[:2]]
    found = lighting.zone_energy(R.log_values(spark, values), devices)
    june, july = dt.datetime(2015, 6, 1), dt.datetime(2015, 7, 1)
    assert rows_of(found, ["zone", "month", "device_count", "energy_used", "reset_count"]) == [
        ("/A", june, 1, 0.0, 0),
        ("A", june, 1, 2.5, 1),
        ("A", july, 1, 1.0, 0),
        ("A/B", june, 1, 2.5, 1),
        ("A/B", july, 1, 1.0, 0),
    ]
