"""Exact positions and running totals within groups, without holding a group in one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task; one
busy lamp, or a whole table for a global order, would then sit in a single task. Here the
rows are range-partitioned on (group, order) instead, so a large group spreads over many
partitions. Each partition numbers its own rows; a small table of per-(partition, group)
counts then gives every block the number of its group's rows in earlier partitions.
That table has at most (partitions + groups) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampyris.session import ensure_checkpoint_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_positions(
    df: DataFrame,
    order: Sequence,
    group: Sequence[str] = (),
    weight: str | None = None,
    position: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` is a list of column names or sort expressions (``F.col('v').desc()``) and
    should make the order total. With ``weight``, the added column is instead the running
    total of that column through the current row. ``group_size`` names an optional column
    holding the group's row count (or weight total).

    The sorted rows are checkpointed to the shared folder, which fixes each row's
    partition and cuts the lineage before the counts are joined back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group = list(group)
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + [_col(o) for o in order]
    staged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint()
    )
    amount = F.lit(1).cast("long") if weight is None else F.col(weight)
    blocks = staged.groupBy("_part", *group).agg(
        F.min("_seq").alias("_first"), F.sum(amount).alias("_n")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if group_size:
        blocks = blocks.withColumn(group_size, F.sum("_n").over(Window.partitionBy(*group)))
    renamed = {g: f"_g{i}" for i, g in enumerate(group)}
    blocks = blocks.select(
        F.col("_part").alias("_bpart"),
        *[F.col(g).alias(a) for g, a in renamed.items()],
        "_first",
        "_offset",
        *([group_size] if group_size else []),
    )
    cond = [staged["_part"] == blocks["_bpart"]] + [
        staged[g].eqNullSafe(blocks[a]) for g, a in renamed.items()
    ]
    joined = staged.join(blocks, cond, "inner")
    if weight is None:
        local = F.col("_seq") - F.col("_first") + 1
    else:
        running = (
            Window.partitionBy("_part", *group)
            .orderBy("_seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local = F.sum(F.col(weight)).over(running)
    out = joined.withColumn(position, F.col("_offset") + local)
    return out.drop("_part", "_seq", "_bpart", "_first", "_offset", *renamed.values())


def sort_positions(df: DataFrame, order: Sequence, position: str = "position") -> DataFrame:
    """A global 1-based position column under ``order``, computed in parallel."""
    return ordered_positions(df, order, (), position=position)


def rank_by_mean(
    means: DataFrame,
    mean_col: str = "mean_value",
    by: Sequence[str] = ("zone_path",),
    item: str = "lamp",
    rank: str = "lamp_rank",
    digits: int = 6,
) -> DataFrame:
    """Number items within ``by`` from 1 by their mean rounded to ``digits``, ascending.

    Null means come first; ties break on the item in binary order.
    """
    order = [F.round(F.col(mean_col), digits).asc_nulls_first(), F.col(item).asc()]
    ranked = ordered_positions(means, order, by, position=rank)
    return ranked.withColumn(rank, F.col(rank).cast("int"))


def measure_order(df: DataFrame, names: Sequence[str], column: str = "measure", out: str = "measure_order") -> DataFrame:
    """Position of each row's measure in a fixed list of names (1-based, 0 if absent)."""
    listed = F.array(*[F.lit(n) for n in names])
    return df.withColumn(out, F.array_position(listed, F.col(column)).cast("int"))


def with_previous(df: DataFrame, order: Sequence, group: Sequence[str], columns: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add the values that some columns have in the row before, within each group under ``order``.

    The row before comes from exact positions and a join on (group, position - 1), so a busy
    group's series spreads over many tasks. A group's first row gets nulls.
    """
    numbered = ordered_positions(df, order, group, position="_pos")
    before = numbered.select(*group, (F.col("_pos") + 1).alias("_pos"), *[F.col(c).alias(prefix + c) for c in columns])
    return numbered.join(before, [*group, "_pos"], "left").drop("_pos")
