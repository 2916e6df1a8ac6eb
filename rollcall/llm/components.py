"""Connected components: of a large graph in Spark, and of the few links that one task holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.workspace import Workspace

#: Links that a task joins up at once.
LINKS_AT_ONCE = 1 << 20


def first_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the first one that links ``left[k] - right[k]`` lead to."""
    first = np.arange(size)
    while True:
        least = np.minimum(first[left], first[right])
        new = first.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def contracted(links: DataFrame) -> DataFrame:
    """Links ``(high, low)`` that join the same ids as before, but tie each id of a task to the smallest it reaches there."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def forest() -> pa.RecordBatch:
            high, low = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
            ids, places = np.unique(np.concatenate([high, low]), return_inverse=True)
            first = first_reachable(len(ids), places[: len(high)], places[len(high) :])
            tied = np.flatnonzero(first < np.arange(len(ids)))
            return pa.record_batch([ids[tied], ids[first[tied]]], names=["high", "low"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= LINKS_AT_ONCE:
                held = [forest()]
                if held[0].num_rows >= LINKS_AT_ONCE // 2:
                    yield held.pop()
        if held:
            yield forest()

    return links.select("high", "low").mapInArrow(contract, "high long, low long")


def all_settled(edges: DataFrame) -> bool:
    """Whether every larger end ``high`` has one link only, to an id that is nobody's larger end."""
    ends = edges.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    found = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not found.agg(F.max((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0]


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every end of the links ``(a, b)``.

    Each task first joins up the links that it holds, which settles a small
    graph at once. What lies across tasks is joined by two steps in turn until
    every node is tied to its component's smallest: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    steps grows with the logarithm of the longest chain. Beyond what a task holds
    anyway, a node's links are never gathered in one place, only their minimum.
    """

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        # edges are (high, low) pairs with high > low
        if larger:
            both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
            )
            least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
            moved = edges.withColumnRenamed("low", "node").join(least, "node").select("high", F.col("least").alias("low"))
            return moved.distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()

    distinct = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = workspace.store(contracted(distinct))
    while not all_settled(edges):
        old = edges
        edges = workspace.store(contracted(step(step(edges, larger=True), larger=False)))
        workspace.drop(old)
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
