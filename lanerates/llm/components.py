"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanerates.session import cut_lineage

#: Links that one task contracts at once.
TASK_LINKS = 1 << 14


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b) that aren't the least of their group, and that least node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    nodes = np.fromiter(parent, np.int64, len(parent))
    roots = np.fromiter(map(root, parent), np.int64, len(parent))
    return nodes[nodes != roots], roots[nodes != roots]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= TASK_LINKS:
            yield _trees(held)
            held, size = [], 0
    if held:
        yield _trees(held)


def _trees(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = union_find(*(np.concatenate([batch[end].to_numpy() for batch in batches]) for end in ("a", "b")))
    return pa.RecordBatch.from_pydict({"node": nodes, "root": roots})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b: long) but the least of its component, which is ``root``.

    Every task first contracts about ``TASK_LINKS`` links by union-find to one
    link per node; if there were no more, that is the result.  Else each node
    links its roots to the least of them and moves on to that one's own root,
    which halves the way to go, until nothing changes.  Tables are only joined
    and grouped by node; no component is gathered anywhere.  ``links`` are read
    twice and should be stored.
    """
    links = links.select("a", "b").where("a <> b")
    tasks = -(-links.count() // TASK_LINKS)
    trees = links.coalesce(max(1, tasks)).mapInArrow(_contract, "node long, root long")
    if tasks <= 1:
        return cut_lineage(trees)
    trees = trees.distinct()
    while True:
        least = trees.groupBy("node").agg(F.min("root").alias("least"))
        pairs = F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))
        relinked = cut_lineage(trees.join(least, "node").select(F.inline(pairs)).where("node <> root").distinct())
        above = relinked.groupBy("node").agg(F.min("root").alias("above"), F.count(F.lit(1)).alias("roots"))
        moved = relinked.join(above.select(F.col("node").alias("root"), "above"), "root", "left")
        trees = cut_lineage(moved.select("node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")).distinct())
        open_ends = trees.agg(F.max("moved").alias("moved"), F.count(F.lit(1)).alias("rows"), F.count_distinct("node").alias("nodes")).first()
        trees = trees.select("node", "root").distinct()
        if not open_ends.moved and open_ends.rows == open_ends.nodes:
            return trees
