"""Chat training text from reply trees: each chosen path from root to leaf is a conversation.

Paths are found by joining the reply links with themselves. Each round doubles how far up a
link reaches, so a thread of a thousand replies takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import settle
from eventide.operators.ordered import top_k_per_group

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of common others start like this; a backslash after
#: the first character disarms them, and one more is added where some are there already.
_CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def best_leaves(messages: DataFrame, branches: int) -> DataFrame:
    """``node``: the ends of the ``branches`` best paths of every tree, by the mean score of a path.

    Scores are added up along the links, one row per message, so no path is written out for this.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select(F.col("node").alias("up")).withColumn("known", F.lit(True))
    sums = settle(nodes.withColumn("up", F.col("parent")).join(known, "up", "left").select(
        "tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), "total", F.lit(1).cast("long").alias("held")))
    leaves = sums.join(sums.select(F.col("up").alias("node")).distinct(), "node", "left_anti").select("node")
    open_, before = sums.where("up IS NOT NULL").count(), None
    # What stays open when all reach twice as far runs in circles.
    while open_ and open_ != before:
        above = sums.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
                            F.col("held").alias("further"))
        sums = settle(sums.join(above, "up", "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("held") + F.coalesce("further", F.lit(0))).alias("held")))
        open_, before = sums.where("up IS NOT NULL").count(), open_
    ends = sums.where("up IS NULL").join(leaves, "node").withColumn("mean", F.col("total") / F.col("held"))
    return top_k_per_group(ends, ["tree"], [F.desc("mean"), F.col("node")], branches, spread_by="node").select("node")


def paths(messages: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """``leaf, node, above``: for each message without replies, the messages from it up to its root.

    ``messages(node, parent)`` has distinct nodes; a null or unknown parent makes a root.
    Messages whose parents run in a circle have no root and are left out. ``ends(node)`` limits
    the paths to those that end there.
    """
    nodes = messages.select("node", "parent")
    hop = settle(nodes.join(nodes.select(F.col("node").alias("up")), F.col("parent") == F.col("up")).select("node", "up"))
    roots = nodes.join(hop, "node", "left_anti").select("node")
    leaves = nodes.join(hop.select(F.col("up").alias("node")).distinct(), "node", "left_anti")
    if ends is not None:
        leaves = leaves.join(ends, "node", "left_semi")
    found = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("above"))
    steps, open_ = 1, hop.count()
    while open_:
        found = settle(found.union(found.join(hop, "node").select("leaf", F.col("up").alias("node"),
                                                                  F.col("above") + steps)))
        further = hop.select(F.col("node").alias("from"), F.col("up").alias("node"))
        hop = settle(further.join(hop, "node").select(F.col("from").alias("node"), "up"))
        steps *= 2
        # Reaching twice as far leaves fewer links, unless all that are left run in circles.
        open_, before = hop.count(), open_
        if open_ == before:
            break
    rooted = found.join(roots, "node").select("leaf")
    return found.join(rooted, "leaf", "left_semi")


def conversations(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """``tree, leaf, score, formatted, loss``: one row per chosen path of ``messages``.

    ``messages`` has ``tree, node, parent, role, text, score``. A path scores the mean of its
    messages, null counting as 0; the ``branches`` best of a tree are kept, all by default, and
    ties go to the lesser leaf. ``loss`` lists the code points, end exclusive, of the texts
    whose role is ``learn_from``. Null roles and texts are written as empty ones.
    """
    said = messages.select("tree", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    ends = None if branches is None else best_leaves(messages, branches)
    lines = paths(messages, ends).join(said, "node")
    head = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = escaped(F.coalesce("text", F.lit("")))
    written = lines.select("tree", "leaf", "above", "role", "score", F.length(head).alias("head"),
                           F.length(body).alias("body"), F.concat(head, body, F.lit(END)).alias("line"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("line")).over(before), F.lit(0)) + F.col("head")
    placed = written.withColumn("start", start).withColumn("end", F.col("start") + F.col("body"))
    mask = F.when(F.col("role") == learn_from, F.struct("start", "end"))
    return placed.groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"),
        F.array_join(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "line")))["line"], "").alias("formatted"),
        F.sort_array(F.collect_list(mask)).alias("loss"))


def turns(formatted: Column) -> Column:
    """Read a formatted conversation back: its roles and texts in order."""
    lines = F.filter(F.split(formatted, r"<\|end\|>"), lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(
        unescaped(F.substring_index(F.substring(line, len(TURN) + 1, 1_000_000_000), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(line, TEXT, -1)).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
