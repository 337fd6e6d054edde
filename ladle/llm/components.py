"""Connected components of large graphs by alternating stars.

Every round hangs each node's neighbours on the smallest node that it sees,
first the larger neighbours, then the smaller ones. The graph turns into one
star per component in a number of rounds that grows with the logarithm of its
size, and no round gathers the neighbours of a node in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ladle.llm.common import keep


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b of one task as stars: each node with its component's smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        for side in (u, v, root[u], root[v]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaves], nodes[root[leaves]]


def _hang(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each neighbour (``b``) of each node (``a``) with the smallest node that ``a`` sees."""
    # Written out, so that both sides of the join are shuffled and Spark can
    # split a node with very many neighbours.
    lowest = keep(neighbours.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")))
    return links.join(lowest, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
                 .first())


def components(links: DataFrame) -> DataFrame:
    """(id, root): for every node with a link, the smallest node reachable from it.

    ``links`` has two long columns ``a`` and ``b``; rows with nulls and links
    of a node to itself are ignored, so a node without other links has no row.
    """
    links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = keep(_hang(both, both).where("b > a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        hung = _hang(links, links)
        links = keep(hung.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                     .unionByName(hung.select("a", F.col("low").alias("b"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), "b"))
    return roots.distinct().select(F.col("a").alias("id"), F.col("b").alias("root"))
