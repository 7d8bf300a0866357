"""A manifest of a dataset: hash trees over its documents, and proofs for each of them.

The documents of a source are the leaves of a tree in which every 16 neighbours are hashed into
one node, until one node is left; the tops of the sources form a tree of their own, whose top
stands for the whole dataset. A document changed, lost or moved changes that root. Its proof is
the list of the nodes beside its way up, from which anyone who holds the document alone can work
out the root again.

A tree is cut into superblocks of three levels. Each is reduced to its top by one task, and the
tops into higher superblocks, so the largest source needs as many rounds as a logarithm of its
size. On the way back every superblock meets the few outer nodes above it and finishes its
documents' proofs in one go.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import rank_rows, settle

#: Neighbours hashed into one node, and levels in a superblock.
FAN = 16
HEIGHT = 3


def record_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record, each field written with its length so that none runs into the next."""
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def joint_hash(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels(nodes: list[str], held: int, fan: int, height: int) -> list[list[str]]:
    """A superblock's nodes level by level, up to its top.

    ``held`` is the number of nodes in the whole tree at the lowest level: a tree that fits
    into one superblock ends where a single node is left, any other goes on above.
    """
    found = [nodes]
    whole = held <= fan ** height
    while len(found[-1]) > 1 if whole else len(found) <= height:
        below = found[-1]
        found.append([joint_hash(below[i:i + fan]) for i in range(0, len(below), fan)])
    return found


def paths(nodes: list[str], held: int, fan: int, height: int) -> list[list[tuple[str, str]]]:
    """For each node, what stands before and after its way up the superblock, lowest level first."""
    found = levels(nodes, held, fan, height)
    ways = []
    for i in range(len(nodes)):
        way = []
        for level in found[:-1]:
            run = i // fan * fan
            way.append(("".join(level[run:i]), "".join(level[i + 1:run + fan])))
            i //= fan
        ways.append(way)
    return ways


def rounds(nodes: DataFrame, fan: int, height: int) -> list[DataFrame]:
    """The ``nodes(tree, at, held, node)`` and, round by round, the tops of their superblocks.

    The last round holds one node for each tree.
    """
    block = fan ** height

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        held = int(rows["held"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "held": [-(-held // block)],
                             "node": [levels(list(rows["node"]), held, fan, height)[-1][0]]})

    found = [nodes]
    while (found[-1].agg(F.max("held")).first()[0] or 0) > 1:
        found.append(settle(found[-1].select("tree", "at", "held", "node")
                            .groupBy("tree", F.floor(F.col("at") / block).alias("block"))
                            .applyInPandas(top, "tree string, at long, held long, node string")))
    return found


def lower_paths(nodes: DataFrame, outer: DataFrame, fan: int, height: int) -> DataFrame:
    """``tree, at, before, after``: the whole way from each node to the root.

    ``outer`` has the same columns for the tops of the nodes' superblocks.
    """
    def join(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        ways = paths(list(rows["node"]), int(rows["held"].iloc[0]), fan, height)
        higher = list(zip(above["before"].iloc[0], above["after"].iloc[0]))
        full = [[*way, *higher] for way in ways]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "before": [[b for b, _ in way] for way in full],
                             "after": [[a for _, a in way] for way in full]})

    return (nodes.select("tree", "at", "held", "node").groupBy("tree", F.floor(F.col("at") / fan ** height).alias("block"))
            .cogroup(outer.groupBy("tree", F.col("at").alias("block")))
            .applyInPandas(join, "tree string, at long, before array<string>, after array<string>"))


def audited(records: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf",
            found: str = "found", fan: int = FAN, height: int = HEIGHT) -> DataFrame:
    """Check records as ``found`` now against the manifest of their recorded hashes, ``leaf``.

    Returns ``key, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row:
    the top of the source's tree, that of the dataset, a digest of the proof, the root that
    ``found`` leads to along the proof, and whether it is the right one.

    Leaves stand in the order of ``key``, null first, equal keys in the order of their hashes,
    and sources in the order of their UTF-8 bytes, null first. Repeated rows are leaves of
    their own. Other columns are left out, so none can clash. No records give no rows.
    """
    key_type = records.schema[key].dataType
    # A null source sorts first and stays apart from an empty one.
    rows = records.select(F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"),
                          F.col(key).alias("key"), F.col(leaf).alias("node"), F.col(found).alias("now"))
    forest = rounds(settle(rank_rows(rows, ["tree"], ["key", "node", "now"], "at", "held")), fan, height)
    tops = settle(rank_rows(forest[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"),
                            ["tree"], ["name"], "at", "held"))
    crown = rounds(tops, fan, height)

    none = F.array().cast("array<string>")
    way = crown[-1].select("tree", "at", none.alias("before"), none.alias("after"))
    for nodes in reversed(crown[:-1]):
        way = lower_paths(nodes, way, fan, height)
    roots = tops.crossJoin(F.broadcast(crown[-1].select(F.col("node").alias("root"))))
    heads = settle(roots.join(way.drop("tree"), "at").select(
        F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "before", "after"))
    way = heads.select("tree", F.lit(0).cast("long").alias("at"), "before", "after")
    for nodes in reversed(forest[1:-1]):
        way = lower_paths(nodes, way, fan, height)
    outer = way.join(heads.select("tree", "subroot", "root"), "tree")

    def finish(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        ways = paths(list(rows["node"]), int(rows["held"].iloc[0]), fan, height)
        top = above.iloc[0]
        higher = list(zip(top["before"], top["after"]))
        proofs, folded = [], []
        for now, way in zip(rows["now"], ways):
            proof = sha256()
            for before, after in (*way, *higher):
                proof.update((before + after).encode())
                now = joint_hash((before, now, after))
            proofs.append(proof.hexdigest())
            folded.append(now)
        return pd.DataFrame({"key": rows["key"], "leaf": rows["node"], "subroot": top["subroot"], "root": top["root"],
                             "proof_sha256": proofs, "folded_root": folded})

    # As text, so that a null key does not turn its neighbours into floats.
    leaves = forest[0].withColumn("key", F.col("key").cast("string"))
    done = leaves.groupBy("tree", F.floor(F.col("at") / fan ** height).alias("block")).cogroup(
        outer.groupBy("tree", F.col("at").alias("block"))).applyInPandas(
        finish, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return done.select(F.col("key").cast(key_type).alias(key), "leaf", "subroot", "root", "proof_sha256",
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
