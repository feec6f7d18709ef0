"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.frames import cut


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); nodes share a root if links lead from one to the other.

    In every turn each node merges into the neighbour, or itself, that comes first in a new random order, and on
    into that one's own choice, which shortens long chains quickly. Only nodes that still have links to others take part in the next turn.
    """
    links = cut(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    turns: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(len(turns)), node).alias("rank"), F.col(node).alias("into"))
        first = F.array_min(F.array(rank("a"), rank("b")))
        ends = links.select(F.explode(F.array("a", "b")).alias("node"), first.alias("first"))
        step = ends.groupBy("node").agg(F.min("first")["into"].alias("into"))
        into = cut(step.join(step.toDF("into", "further"), "into").select("node", F.col("further").alias("into")))
        turns.append(into)
        links = (links.join(into.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
                 .join(into.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
                 .where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")))
        links = cut(links.distinct())
    if not turns:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = turns[-1].withColumnRenamed("into", "root")
    for into in reversed(turns[:-1]):
        later = roots.select(F.col("node").alias("into"), "root")
        roots = into.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    return cut(roots)


def leaders(links: DataFrame) -> DataFrame:
    """(node, root): for each node of ``links`` (a, b) itself or the neighbour that has the most links.

    Nodes of one root are connected, but connected nodes may have different roots. It takes one turn only.
    """
    ends = links.union(links.select("b", "a")).toDF("node", "other")
    many = ends.groupBy("node").agg(F.count(F.lit(1)).alias("many"))
    offers = ends.join(many.toDF("other", "many"), "other").select("node", F.struct("many", "other").alias("best"))
    own = many.select("node", F.struct("many", F.col("node").alias("other")).alias("best"))
    return offers.union(own).groupBy("node").agg(F.max("best")["other"].alias("root"))


def smallest_member(members: DataFrame, group: str, member: str, name: str) -> DataFrame:
    """``members`` with the smallest value of ``member`` in each row's ``group``."""
    least = members.groupBy(group).agg(F.min(member).alias(name))
    return members.join(least, group)


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links lead to, for each of ``n`` indexes."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root
