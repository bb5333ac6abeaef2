"""Mix sources to target weights through a tree of domains, languages and sources.

The token budget is split at the root among the domains by their weights, in each domain
among its languages, and so on down to the leaves. A node that can't use its share, even
when its documents are repeated ``max_epochs`` times, takes what it can; the rest goes to its
siblings by their weights, and only what they can't use either falls to the parent's
siblings. A leaf then takes whole epochs of its documents and a prefix of one more, in an
order that depends on the seed, the epoch and the document.

Null and empty texts have no tokens and are taken with their epoch. A null level is a node
of its own. Rows equal in id and text are taken or left together. A weight of 0 leaves a
node out. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampyris.session import ensure_checkpoint_dir

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 2
SEED = 17
# Orders are cut in two steps: to one of so many buckets, then within it.
BUCKET_BITS = 12

# Up to so many leaves are sent to all workers; more are joined in ``SPREAD`` parts each.
BROADCAST_LEAVES = 100_000
SPREAD = 64

# Production weights of the nodes by level; others weigh 1.
WEIGHTS: dict[str, dict[str, float]] = {
    "domain": {"web": 1.0, "curated": 1.5},
    "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0},
}
WEB_SOURCES = ("src0",)


def domain_of(source: Column) -> Column:
    """The domain of a source: the open web, or a curated collection."""
    return F.when(source.isin(*WEB_SOURCES), "web").otherwise("curated")


def token_count(text: Column) -> Column:
    """Words of a text, the unit of the budget."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(
    leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float | None, max_epochs: int, levels: Sequence[str]
) -> DataFrame:
    """Add ``budget`` to leaves (the levels, tokens): the tokens that each is to give.

    ``total`` defaults to all tokens there are. The tables here have a row for each node.
    """

    def weight(level: str) -> Column:
        known = [F.when(F.col(level) == name, F.lit(float(w))) for name, w in weights.get(level, {}).items()]
        return F.coalesce(*known, F.lit(1.0))

    useful = F.lit(1.0)
    for level in levels:
        useful = useful * F.when(weight(level) > 0, 1.0).otherwise(0.0)
    leaves = leaves.withColumn("most", F.col("tokens") * useful * max_epochs)
    everywhere = Window.partitionBy(F.lit(0))
    wanted = F.sum("tokens").over(everywhere) if total is None else F.lit(float(total))
    given = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("most").alias("most"), F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("weight", weight(levels[depth - 1]))
        if given is None:
            nodes = nodes.withColumn("budget", F.least(F.sum("most").over(everywhere), wanted))
        else:
            nodes = nodes.join(given, above)
        # Nodes that need the least for their weight are filled first; the others share what they leave.
        fullness = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0)
        siblings = Window.partitionBy(*above, F.lit(0)).orderBy("fullness", levels[depth - 1])
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        onwards = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        nodes = (
            nodes.withColumn("fullness", fullness)
            .withColumn("rate", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
            .withColumn("open", F.col("fullness") > F.col("rate"))
            # The first node that its share doesn't fill sets the rate of all after it.
            .withColumn("rate", F.min(F.when(F.col("open"), F.struct("fullness", "rate"))).over(siblings)["rate"])
        )
        given = nodes.select(*path, F.least("most", F.coalesce(F.col("rate") * F.col("weight"), F.col("most"))).alias("budget"))
    return leaves.join(given, list(levels)).drop("most")


def with_leaf(rows: DataFrame, leaves: DataFrame, names: Sequence[str], many: bool) -> DataFrame:
    """Add each row's leaf figures without gathering a leaf's rows in one task.

    A table of ``many`` leaves is repeated for ``SPREAD`` parts of the rows, by their ``_mix_id``.
    """
    if not many:
        return rows.join(F.broadcast(leaves), list(names))
    parts = leaves.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod("_mix_id", F.lit(SPREAD)).cast("int")
    return rows.withColumn("_part", part).join(parts.hint("merge"), [*names, "_part"]).drop("_part")


def mix(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    total: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    levels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The chosen documents (doc_id, text and the levels' columns), with ``epoch`` from 1.

    A document comes once for each epoch that takes it. ``levels`` maps level names to
    expressions, from the root down.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    levels = levels or {"domain": domain_of(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    names = [f"_mix_{name}" for name in levels]
    weights = {f"_mix_{name}": w for name, w in weights.items()}
    node = [F.coalesce(c.cast("string"), F.lit("\0")).alias(n) for n, c in zip(names, levels.values())]
    identity = F.xxhash64("doc_id", "text").alias("_mix_id")

    counted = docs.select(*node, identity, token_count(F.col("text")).alias("tokens")).checkpoint()
    leaves = budgets(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")), weights, total, max_epochs, names)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    leaves = leaves.select(*names, whole.cast("int").alias("_whole"), (F.col("budget") - whole * F.col("tokens")).alias("_rest")).checkpoint()
    many = leaves.count() > BROADCAST_LEAVES

    # The prefix of the last epoch: the last bucket that fits, then the last order within the next.
    place = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_mix_id"))
    bucket = F.shiftrightunsigned("_place", 64 - BUCKET_BITS)
    placed = with_leaf(counted, leaves, names, many).withColumn("_place", place).withColumn("_bucket", bucket)
    filled = Window.partitionBy(*names).orderBy("_bucket")
    edges = (
        placed.groupBy(*names, "_rest", "_bucket")
        .agg(F.sum("tokens").alias("n"))
        .withColumn("upto", F.sum("n").over(filled))
        .where("upto > _rest")
        .groupBy(*names)
        .agg(F.min(F.struct("_bucket", (F.col("_rest") - F.col("upto") + F.col("n")).alias("left"))).alias("edge"))
        .select(*names, F.col("edge._bucket").alias("_edge"), F.col("edge.left").alias("_left"))
    )
    inside = with_leaf(placed, edges, names, many).where("_bucket = _edge")
    running = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        inside.withColumn("upto", F.sum("tokens").over(running))
        .where("upto <= _left")
        .groupBy(*names)
        .agg(F.max("_place").alias("_last"))
    )
    plan = leaves.join(edges.drop("_left"), names, "left").join(last, names, "left").checkpoint()

    chosen = with_leaf(docs.select("*", *node, identity), plan, names, many).withColumn("_place", place).withColumn("_bucket", bucket)
    in_prefix = (
        F.col("_edge").isNull()
        | (F.col("_bucket") < F.col("_edge"))
        | ((F.col("_bucket") == F.col("_edge")) & (F.col("_place") <= F.col("_last")))
    ) & (F.col("_rest") > 0)
    copies = F.col("_whole") + F.when(in_prefix, 1).otherwise(0)
    kept = [c for c in docs.columns if c.lower() != "epoch"]
    return chosen.where(copies > 0).select(*kept, F.explode(F.sequence(F.lit(1), copies)).alias("epoch"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the mixture by their ids, with the epoch of each copy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs).select("doc_id", "lang", "source", domain_of(F.col("source")).alias("domain"), "epoch")
