"""Grouped statistics over wide readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris import schema
from lampyris.functions.stats import exact_mean
from lampyris.functions.times import floor_hour
from lampyris.operators.ranking import ordered_positions

# A decimal type that holds every metric exactly, used when metrics share one column.
METRIC_DECIMAL = T.DecimalType(16, 6)


def metric_means(metrics: Sequence[str] = schema.METRIC_COLUMNS, prefix: str = "avg_"):
    """Exact means of each metric's non-null values, as doubles."""
    return [exact_mean(m).alias(prefix + m) for m in metrics]


def hourly_averages(
    df: DataFrame, by: Sequence[str] = ("zone_path",), metrics: Sequence[str] = schema.METRIC_COLUMNS
) -> DataFrame:
    """Row count and metric means per group and clock hour; hours without rows are absent."""
    return df.groupBy(*by, floor_hour("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("row_count"), *metric_means(metrics)
    )


def hourly_series(df: DataFrame, metric: str, by: Sequence[str] = ("lamp",)) -> DataFrame:
    """Mean of one metric per group and clock hour."""
    return df.groupBy(*by, floor_hour("event_time").alias("hour_start")).agg(
        exact_mean(metric).alias("mean_value")
    )


def hour_profile(
    df: DataFrame, by: Sequence[str] = ("zone_path",), metrics: Sequence[str] = schema.METRIC_COLUMNS
) -> DataFrame:
    """Row count and metric means per group and hour of day (0-23) across all dates."""
    return df.groupBy(*by, F.hour("event_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("row_count"), *metric_means(metrics)
    )


def metrics_long(
    df: DataFrame,
    ids: Sequence[str] = ("zone_path", "lamp"),
    metrics: Sequence[str] = schema.METRIC_COLUMNS,
    keep_nulls: bool = False,
) -> DataFrame:
    """One row per input row and metric: (ids..., metric, value) with exact decimal values."""
    typed = df.select(*ids, *[F.col(m).cast(METRIC_DECIMAL).alias(m) for m in metrics])
    long = typed.unpivot(list(ids), list(metrics), "metric", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def spread(df: DataFrame, by: Sequence[str] = ("zone_path", "lamp"), metrics=schema.METRIC_COLUMNS) -> DataFrame:
    """Per group and metric: count, mean and sample standard deviation of non-null values."""
    long = metrics_long(df, by, metrics)
    return long.groupBy(*by, "metric").agg(
        F.count("value").alias("value_count"),
        exact_mean("value").alias("mean_value"),
        F.stddev_samp(F.col("value").cast("double")).alias("stddev_value"),
    )


def metric_spread(df: DataFrame, metric: str, by: Sequence[str] = ("lamp",)) -> DataFrame:
    """Mean and sample standard deviation of one metric per group, over every non-null row."""
    return (
        df.where(F.col(metric).isNotNull())
        .groupBy(*by)
        .agg(
            exact_mean(metric).alias("mean_value"),
            F.stddev_samp(F.col(metric).cast("double")).alias("stddev_value"),
        )
    )


def lamp_means(df: DataFrame, metric: str, by: Sequence[str] = ("zone_path", "lamp")) -> DataFrame:
    """Mean of one metric per group, null for groups without values."""
    return df.groupBy(*by).agg(exact_mean(metric).alias("mean_value"))


def points(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Distinct points: (groups..., measures...) with every measure non-null, as doubles."""
    return (
        df.select(*by, *[F.col(m).cast("double").alias(m) for m in measures])
        .dropna(subset=list(measures))
        .distinct()
    )


def column_profile(df: DataFrame, metrics: Sequence[str] = schema.METRIC_COLUMNS) -> DataFrame:
    """Exact statistics of each metric column: counts, distinct values, extremes and median.

    Values are first counted per (metric, value), which bounds the data by the number of
    distinct values. The median comes from running totals of those counts, computed
    without a whole column in one task.
    """
    long = metrics_long(df, (), metrics, keep_nulls=True)
    counted = long.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("cnt"))
    present = counted.where(F.col("value").isNotNull())
    running = ordered_positions(present, ["value"], ["metric"], weight="cnt", position="cum", group_size="total")
    low_mid = F.floor((F.col("total") + 1) / 2)
    high_mid = F.ceil((F.col("total") + 1) / 2)

    def value_at(rank):
        holds = (F.col("cum") - F.col("cnt") < rank) & (rank <= F.col("cum"))
        return F.max(F.when(holds, F.col("value").cast("double")))

    stats = running.groupBy("metric").agg(
        F.sum("cnt").alias("non_null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min(F.col("value").cast("double")).alias("min_value"),
        F.max(F.col("value").cast("double")).alias("max_value"),
        ((value_at(low_mid) + value_at(high_mid)) / 2).alias("median_value"),
    )
    rows = counted.groupBy("metric").agg(F.sum("cnt").alias("row_count"))
    out = rows.join(stats, "metric", "left")
    return out.select(
        F.col("metric").alias("column_name"),
        "row_count",
        F.coalesce("non_null_count", F.lit(0)).cast("long").alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value",
        "max_value",
        "median_value",
    )


def column_profile_approx(
    df: DataFrame, metrics: Sequence[str] = schema.METRIC_COLUMNS, rsd: float = 0.01, accuracy: int = 10000
) -> DataFrame:
    """Column statistics from mergeable sketches: approximate distinct count and median.

    The distinct count has relative standard deviation ``rsd``; the median is a value of
    the column whose rank is within ``1/accuracy`` of the middle. Counts and extremes are exact.
    """
    long = metrics_long(df, (), metrics, keep_nulls=True)
    v = F.col("value").cast("double")
    return long.groupBy(F.col("metric").alias("column_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(v).alias("non_null_count"),
        F.approx_count_distinct(v, rsd).alias("distinct_count"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.percentile_approx(v, 0.5, accuracy).alias("median_value"),
    )


def default_rollup(df: DataFrame) -> DataFrame:
    """Declared default totals per year: sums, row and text counts, distinct voltages."""
    return df.groupBy(F.year("event_time").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(m).alias("sum_" + m) for m in schema.METRIC_COLUMNS],
        F.count("zone_path").alias("zone_count"),
        F.count("lamp").alias("lamp_count"),
        F.count_distinct("main_voltage").alias("distinct_voltages"),
    )


def domain(df: DataFrame, column: str = "zone_path") -> DataFrame:
    """Distinct values of a column that still have rows."""
    return df.select(column).distinct()
