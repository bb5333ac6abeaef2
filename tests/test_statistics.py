"""Order statistics, box plots, trends and grouped means against hand results and brute force."""

from __future__ import annotations

import random

import pandas as pd

from lampyris.operators import aggregates, boxplot
from lampyris.operators.ranking import ordered_positions, rank_by_mean, sort_positions
from tests import rows as R


def values_frame(spark, groups):
    data = [(g, float(v)) for g, vs in groups.items() for v in vs]
    return spark.createDataFrame(data, "g string, v double")


def test_box_plot_of_the_worked_example(spark):
    df = values_frame(spark, {"a": [1, 2, 2, 2, 3, 4, 5, 100]})
    r = boxplot.box_stats(df, "v", ["g"], distinct=True).first()
    assert (r["n_points"], r["median"], r["lower_hinge"], r["upper_hinge"]) == (6, 3.5, 2.0, 5.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outlier_count"]) == (1.0, 5.0, 1)
    r = boxplot.box_stats(df, "v", ["g"], distinct=False).first()
    assert (r["n_points"], r["median"], r["lower_hinge"], r["upper_hinge"]) == (8, 2.5, 2.0, 4.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["outlier_count"]) == (1.0, 5.0, 1)
    out = boxplot.outliers(df, "v", ["g"]).collect()
    assert [(o["value"], o["side"]) for o in out] == [(100.0, "high")]


def tukey(values):
    """Brute-force Tukey box statistics of a list of numbers."""
    v = sorted(values)
    n = len(v)
    def at(r):
        return v[r - 1]

    lo_mid, hi_mid = (n + 1) // 2, -(-(n + 1) // 2)
    h = ((n + 1) // 2 + 1) / 2
    fl, ce = int(h), -int(-h // 1)
    lower = (at(fl) + at(ce)) / 2
    upper = (at(n + 1 - fl) + at(n + 1 - ce)) / 2
    step = 1.5 * (upper - lower)
    inside = [x for x in v if lower - step <= x <= upper + step]
    return (n, (at(lo_mid) + at(hi_mid)) / 2, lower, upper, min(inside), max(inside), n - len(inside))


def test_box_plots_match_brute_force_with_a_dominant_group(spark):
    rng = random.Random(7)
    groups = {f"g{i}": [round(rng.gauss(50, 10), 1) for _ in range(rng.randint(1, 12))] for i in range(30)}
    # One group holds most rows, as a busy lamp does.
    groups["busy"] = [round(rng.gauss(230, 5), 1) for _ in range(3000)] + [400.0, -50.0]
    df = values_frame(spark, groups).repartition(7)
    got = {r["g"]: tuple(r[c] for c in boxplot.BOX_COLUMNS) for r in boxplot.box_stats(df, "v", ["g"]).collect()}
    for g, vs in groups.items():
        expect = tukey(sorted(set(vs)))
        assert got[g][0] == expect[0]
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g][1:], expect[1:])), g


def test_positions_and_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    data = [(rng.choice(["a", "b", "c", None]) if i % 5 else "a", rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, v int, id int")
    got = {r["id"]: r["pos"] for r in ordered_positions(df, ["v", "id"], ["g"], position="pos").collect()}
    pdf = pd.DataFrame(data, columns=["g", "v", "id"]).fillna({"g": "<null>"})
    pdf = pdf.sort_values(["g", "v", "id"])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["pos"]))
    weighted = ordered_positions(df, ["v", "id"], ["g"], weight="v", position="cum", group_size="total")
    pdf["cum"] = pdf.groupby("g")["v"].cumsum()
    pdf["total"] = pdf.groupby("g")["v"].transform("sum")
    got = {r["id"]: (r["cum"], r["total"]) for r in weighted.collect()}
    assert got == {i: (c, t) for i, c, t in zip(pdf["id"], pdf["cum"], pdf["total"])}
    glob = {r["id"]: r["position"] for r in sort_positions(df, ["v", "id"]).collect()}
    assert sorted(glob.values()) == list(range(1, 2001))
    assert [i for i, _ in sorted(glob.items(), key=lambda kv: kv[1])] == [
        i for _, _, i in sorted(data, key=lambda t: (t[1], t[2]))
    ]


def test_rank_by_mean_puts_null_first_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [("z", "b", 1.0), ("z", "a", 1.0000000001), ("z", "c", None), ("z", "d", 0.5), ("y", "e", 3.0)],
        "zone_path string, lamp string, mean_value double",
    )
    got = sorted((r["zone_path"], r["lamp_rank"], r["lamp"]) for r in rank_by_mean(df).collect())
    assert got == [("y", 1, "e"), ("z", 1, "c"), ("z", 2, "d"), ("z", 3, "a"), ("z", 4, "b")]


def test_means_skip_nulls_but_counts_do_not(spark):
    df = R.readings(
        spark,
        [
            dict(zone_path="A/B", lamp="L1", event_time="2015-06-01 10:00:00", main_voltage="230"),
            dict(zone_path="A/B", lamp="L2", event_time="2015-06-01 10:20:00", main_voltage=None),
            dict(zone_path="A/B", lamp="L1", event_time="2015-06-01 10:59:59", main_voltage="240"),
            dict(zone_path="a/B", lamp="L1", event_time="2015-06-01 10:10:00", main_voltage="1"),
        ],
    )
    got = {r["zone_path"]: (r["row_count"], r["avg_main_voltage"], r["avg_temperature"]) for r in aggregates.hourly_averages(df).collect()}
    assert got == {"A/B": (3, 235.0, None), "a/B": (1, 1.0, None)}


def test_column_profile_median_and_counts(spark):
    df = R.readings(
        spark,
        [dict(zone_path="z", lamp="l", event_time="2015-06-01 10:00:00", main_voltage=v, energy="5") for v in ["1", "2", "2", "9", None]],
    )
    got = {r["column_name"]: r for r in aggregates.column_profile(df).collect()}
    v = got["main_voltage"]
    assert (v["row_count"], v["non_null_count"], v["distinct_count"], v["min_value"], v["max_value"], v["median_value"]) == (5, 4, 3, 1.0, 9.0, 2.0)
    t = got["temperature"]
    assert (t["row_count"], t["non_null_count"], t["distinct_count"], t["median_value"]) == (5, 0, 0, None)
    assert got["energy"]["median_value"] == 5.0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from lampyris.plans import analytics
    from tests.conftest import rows_of

    jobs = [analytics.hourly_averages_job, analytics.lamp_box_plots_job, analytics.rank_lamps_job, analytics.sort_readings_job, analytics.column_profile_job]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([rows_of(job(spark, odd)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_energy_use_with_a_counter_reset(spark):
    from lampyris.plans.analytics import energy_daily

    day1 = ["10", "15", "3", "5"]
    rows = [dict(zone_path="A/B", lamp="L1", event_time=f"2015-06-01 0{i}:00:00", update_time="2015-06-02 00:00:00", energy=e) for i, e in enumerate(day1)]
    rows += [dict(zone_path="A/B", lamp="L1", event_time="2015-06-02 01:00:00", update_time="2015-06-02 02:00:00", energy="8"),
             dict(zone_path="A/B", lamp="L1", event_time="2015-06-02 02:00:00", update_time="2015-06-02 02:00:00", energy=None)]
    got = sorted((str(r["event_date"]), r["reading_count"], r["energy_used"], r["counter_resets"]) for r in energy_daily(R.readings(spark, rows)).collect())
    assert got == [("2015-06-01", 4, 7.0, 1), ("2015-06-02", 1, 3.0, 0)]


def test_spread_report_filters_on_a_measure_it_does_not_show(spark):
    from lampyris.plans.reports import metric_spread

    rows = [
        dict(zone_path="A/B", lamp="L1", event_time="2015-06-01 10:00:00", metered_power="100", power_factor="0.896"),
        dict(zone_path="A/B", lamp="L1", event_time="2015-06-01 11:00:00", metered_power="200", power_factor=None),
        dict(zone_path="A/B", lamp="L1", event_time="2015-06-01 12:00:00", metered_power="300", power_factor="0.5"),
        dict(zone_path="A/B ", lamp="L1", event_time="2015-06-01 12:00:00", metered_power="300", power_factor="0.9"),
    ]
    r = metric_spread(R.readings(spark, rows), "metered_power", zone="A/B").collect()
    assert len(r) == 1
    assert (r[0]["mean_value"], r[0]["stddev_value"], r[0]["n_points"], r[0]["lamp_rank"]) == (100.0, None, 1, 1)


def test_zone_subtree_matching_is_exact(spark):
    from lampyris.operators.filters import under_zone

    zones = ["A/B", "A/B/C", "A/BC", "a/B", "A/B ", "A"]
    df = spark.createDataFrame([(z,) for z in zones], "zone_path string")
    assert sorted(r[0] for r in under_zone(df, "A/B").collect()) == ["A/B", "A/B/C"]


def test_positions_hold_for_random_groups(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows = st.lists(
        st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(-5, 5), st.integers(0, 3)),
        min_size=1,
        max_size=300,
    )

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows)
    def check(data):
        indexed = [(g, v, w, i) for i, (g, v, w) in enumerate(data)]
        df = spark.createDataFrame(indexed, "g string, v int, w int, id int")
        got = {r["id"]: (r["pos"], r["total"]) for r in ordered_positions(df, ["v", "id"], ["g"], weight="w", position="pos", group_size="total").collect()}
        pdf = pd.DataFrame(indexed, columns=["g", "v", "w", "id"]).fillna({"g": "<null>"}).sort_values(["g", "v", "id"])
        pdf["pos"] = pdf.groupby("g")["w"].cumsum()
        pdf["total"] = pdf.groupby("g")["w"].transform("sum")
        assert got == {i: (p, t) for i, p, t in zip(pdf["id"], pdf["pos"], pdf["total"])}

    check()
