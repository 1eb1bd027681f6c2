"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.common import stored


def roots(a, b) -> dict:
    """Smallest node of each node's component, for links that fit in memory."""
    parent: dict = {}

    def find(x):
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for x, y in zip(a, b):
        x, y = find(x), find(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links (a, b) of each batch by one link from every node to its smallest connected node."""
    for batch in batches:
        top = roots(batch["a"].tolist(), batch["b"].tolist())
        pairs = [(x, y) for x, y in top.items() if x != y]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of the links (a, b); the id is the component's smallest node.

    Stars are contracted in turn: every node hands its larger neighbours, then its smaller ones, to
    the smallest neighbour it knows, until each node links to its component's smallest node alone.
    The number of rounds grows with the logarithm of the longest path. Every round is written to the
    shared folder; a node with very many links is only joined on, never gathered.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    links = stored(links.mapInPandas(contract, "a bigint, b bigint").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = stored(small.union(low).where("a <> b").distinct(), "links")
        # Finished when no node has two smaller neighbours and no smaller neighbour has one itself.
        open_nodes = after.groupBy("a").count().where("count > 1").select("a")
        chained = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        links = after
        if open_nodes.union(chained).isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct()
    )
