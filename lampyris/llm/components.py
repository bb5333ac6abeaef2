"""Connected components of a link table, by stars that Spark joins make smaller each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component. ``links`` has columns a and b.

    Every node is tied to its least neighbour, first from above and then from below, until
    the links stay as they are; that takes rounds in the order of the logarithm of the nodes.
    Only minima are gathered by node, so a node may have any number of links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        found = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = found
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        higher = down.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.where("m < u").select("u", F.col("m").alias("v"))
        down = higher.unionByName(own).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        lower = down.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = lower.unionByName(least.toDF("u", "v")).distinct().checkpoint()
