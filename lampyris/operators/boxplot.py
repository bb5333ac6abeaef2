"""Box-plot statistics with Tukey hinges and 1.5 IQR whiskers, per group.

For ``n`` sorted points: the median is the mean of the points at ranks floor((n+1)/2)
and ceil((n+1)/2); the hinge depth is h = (floor((n+1)/2) + 1) / 2 and each hinge is the
mean of the points at ranks floor(h) and ceil(h), counted from its own end. Whiskers are
the furthest points within 1.5 hinge spreads of the hinges; the rest are outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.operators.ranking import ordered_positions

BOX_COLUMNS = (
    "n_points",
    "median",
    "lower_hinge",
    "upper_hinge",
    "lower_whisker",
    "upper_whisker",
    "outlier_count",
)


def _ranked(df: DataFrame, group: Sequence[str], value: str, distinct: bool) -> DataFrame:
    pts = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if distinct:
        pts = pts.distinct()
    return ordered_positions(pts, ["_v"], group, position="_rank", group_size="_n")


def _fences(ranked: DataFrame, group: Sequence[str]) -> DataFrame:
    n = F.col("_n")
    mid_low = F.floor((n + 1) / 2)
    mid_high = F.ceil((n + 1) / 2)
    depth = (mid_low + 1) / 2

    def at(rank):
        return F.max(F.when(F.col("_rank") == rank, F.col("_v")))

    hinges = ranked.groupBy(*group).agg(
        F.max("_n").alias("n_points"),
        ((at(mid_low) + at(mid_high)) / 2).alias("median"),
        ((at(F.floor(depth)) + at(F.ceil(depth))) / 2).alias("lower_hinge"),
        ((at(n + 1 - F.floor(depth)) + at(n + 1 - F.ceil(depth))) / 2).alias("upper_hinge"),
    )
    step = (F.col("upper_hinge") - F.col("lower_hinge")) * 1.5
    return hinges.withColumn("_lo", F.col("lower_hinge") - step).withColumn("_hi", F.col("upper_hinge") + step)


def box_stats(df: DataFrame, value: str, group: Sequence[str], distinct: bool = True) -> DataFrame:
    """Per group: n_points, median, hinges, whiskers and outlier_count of a value column.

    ``distinct=True`` uses each distinct value once, as the lamp reports do.
    """
    group = list(group)
    ranked = _ranked(df, group, value, distinct)
    fences = _fences(ranked, group)
    within = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    whiskers = (
        ranked.join(fences.select(*group, "_lo", "_hi"), group)
        .groupBy(*group)
        .agg(
            F.min(F.when(within, F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(within, F.col("_v"))).alias("upper_whisker"),
            F.count(F.when(~within, 1)).alias("outlier_count"),
        )
    )
    return fences.drop("_lo", "_hi").join(whiskers, group).select(*group, *BOX_COLUMNS)


def outliers(df: DataFrame, value: str, group: Sequence[str], distinct: bool = True) -> DataFrame:
    """Every point outside its group's whiskers, with the side it breaks ('low' or 'high')."""
    group = list(group)
    ranked = _ranked(df, group, value, distinct)
    fences = _fences(ranked, group)
    joined = ranked.join(fences.select(*group, "_lo", "_hi"), group)
    side = F.when(F.col("_v") < F.col("_lo"), "low").when(F.col("_v") > F.col("_hi"), "high")
    return joined.select(*group, F.col("_v").alias("value"), side.alias("side")).where(F.col("side").isNotNull())
