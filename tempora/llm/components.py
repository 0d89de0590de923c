"""Connected components of links, and bounded cells in which all rows of a key meet."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import shared_dir


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes with one link per node: each to the smallest that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        for end in (left, right):
            np.minimum.at(root, before[end], least)
            np.minimum.at(root, end, least)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            linked = root != np.arange(len(nodes))
            return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    `links` has two columns of integers, in any order and repeated at will. In turn,
    every node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows, until each is linked to its component's smallest node alone. Both
    steps keep what is connected, and the number of rounds grows with the logarithm
    of the largest component. Each round is checkpointed. Links with a null are left out.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` is not null and `{b}` is not null and a > b")
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), "b"))).alias("x")).select(
                "x.node", F.col("x.b").alias("component")
            ).distinct()
        before = state
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).distinct().checkpoint()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of every node to the smallest node it knows."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(turned) if larger else links
    least = near.groupBy("a").agg(F.min(F.least("a", "b")).alias("to"))
    moved = near.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
    return moved.where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b")).unionByName(least.select("a", F.col("to").alias("b")))


def meet_in_cells(rows: DataFrame, keys: list[str], row_id: str, cell_rows: int) -> DataFrame:
    """Deal rows into cells (`cell`, `other`) such that every two rows with equal `keys` share one.

    Rows of a key with more than `cell_rows` rows are split into blocks, and each pair of
    blocks gets a cell of its own, so no task holds a large key. A row's own block
    is `block`; two rows of different blocks meet in exactly one cell.
    """
    sizes = rows.groupBy(*keys).count().where(F.col("count") > cell_rows)
    blocks = sizes.select(*keys, F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks"))
    count = F.coalesce("blocks", F.lit(1))
    own = rows.join(blocks, keys, "left").withColumn("block", F.pmod(F.xxhash64(row_id), count).cast("int"))
    spread = own.withColumn("with", F.explode(F.sequence(F.lit(0), count - 1))).drop("blocks")
    return spread.withColumn("cell", F.least("block", "with")).withColumn("other", F.greatest("block", "with")).drop("with")
