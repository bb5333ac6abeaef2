"""Chat formatting of reply trees: the best branches, each as one conversation.

Messages answer one another. Self-joins that double their reach with every round give each
message its distance from the root and the score of the path to it; the leaves of a tree
are ranked by that score, and the same joins, run back from a chosen leaf, collect its path.
A path becomes one text, with a header and an end mark for each turn, and the byte ranges of
what the assistant says, which are the targets of training.

The template's control strings, and those of other common templates, are escaped in roles
and texts by a backslash after their first character, one more where some follow it
already; ``unescaped`` takes it off again.

A null text or role is empty. A message whose parent is missing is a root; messages that
answer each other in a circle belong to no path. Message ids are unique within their tree.
Equal scores go to the longer path, then to the smaller leaf. An empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampyris.session import ensure_checkpoint_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TARGET_ROLE = "assistant"
# What follows the first character of each control string.
_REST = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", r"$1$2$3")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations of turns (conv_id, turn, role, text) as reply trees: each turn answers the last.

    Turns with the same number follow one another by role and text."""
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(turns)
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        number.alias("message_id"),
        F.when(number > 1, number - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best branches: tree_id, branch from 1, depth from 0, message_id."""
    ensure_checkpoint_dir(messages.sparkSession)
    here = F.expr("a.tree_id <=> b.tree_id and a.up = b.message_id")
    own = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    reach = (
        own.alias("a")
        .join(own.alias("b"), here, "left")
        .select("a.tree_id", "a.message_id", "b.message_id", "a.score")
        .toDF("tree_id", "message_id", "up", "score")
        .withColumn("depth", F.col("up").isNotNull().cast("long"))
        .checkpoint()
    )
    # In round k, up is the message 2**k steps above, or null beyond the root; score and depth
    # cover the steps up to there.
    rounds, longest = [reach], reach.count()
    while 2 ** (len(rounds) - 1) <= longest and not rounds[-1].where("up is not null").isEmpty():
        a, b = rounds[-1].alias("a"), rounds[-1].alias("b")
        total = [F.col(f"a.{c}") + F.coalesce(F.col(f"b.{c}"), F.lit(0)) for c in ("score", "depth")]
        both = a.join(b, here, "left").select("a.tree_id", "a.message_id", "b.up", *total)
        rounds.append(both.toDF("tree_id", "message_id", "up", "score", "depth").checkpoint())

    leaves = rounds[-1].where("up is null").alias("b").join(reach.alias("a"), here, "left_anti")
    ranking = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("depth"), "message_id")
    paths = (
        leaves.withColumn("branch", F.row_number().over(ranking))
        .where(F.col("branch") <= branches)
        .select("tree_id", "branch", "depth", F.col("message_id").alias("up"))
    )
    for k in reversed(range(len(rounds) - 1)):
        above = (
            paths.alias("a")
            .join(rounds[k].alias("b"), here)
            .where("b.up is not null")
            .select("a.tree_id", "a.branch", (F.col("a.depth") - 2**k).alias("depth"), "b.up")
        )
        paths = paths.unionByName(above).checkpoint()
    return paths.withColumnRenamed("up", "message_id")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format messages (tree_id, message_id, parent_id, role, text, score) of each best branch.

    Returns tree_id, branch, formatted, and targets: the ranges of UTF-8 bytes, end exclusive,
    that hold the assistant's texts.
    """
    texts = messages.select("tree_id", F.col("message_id").alias("up"), "role", "text")
    turns = best_paths(messages, branches).alias("b").join(texts.alias("a"), F.expr("a.tree_id <=> b.tree_id and a.up = b.message_id"))
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    text = escaped(F.coalesce("text", F.lit("")))
    turns = turns.select("b.tree_id", "branch", "depth", (F.col("role") == TARGET_ROLE).alias("target"), text.alias("said"), escaped(role).alias("role"))
    turns = turns.withColumn("turn", F.concat(F.lit(OPEN), "role", F.lit("\n"), "said", F.lit(CLOSE)))
    so_far = Window.partitionBy("tree_id", "branch").orderBy("depth")
    end = F.sum(F.octet_length("turn")).over(so_far) - len(CLOSE)
    turns = turns.select("tree_id", "branch", "depth", "turn", "target", end.alias("end"), (end - F.octet_length("said")).alias("start"))
    whole = turns.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "turn", "target", "start", "end"))).alias("turns"))
    targets = F.transform(F.filter("turns", lambda t: t["target"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return whole.select("tree_id", "branch", F.array_join("turns.turn", "").alias("formatted"), targets.alias("targets"))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were: an array of role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(part, len(OPEN) + 1, 2**30), "\n", 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescaped(F.substring(part, F.locate("\n", part) + 1, 2**30)).alias("text"))

    return F.transform(parts, turn)


def target_texts(formatted: Column, targets: Column) -> Column:
    """The texts that training aims at, as they were, in order."""
    data = formatted.cast("binary")

    def said(t: Column) -> Column:
        return unescaped(F.decode(F.substring(data, (t["start"] + 1).cast("int"), (t["end"] - t["start"]).cast("int")), "UTF-8"))

    return F.transform(targets, said)
