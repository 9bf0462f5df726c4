"""Distributed forest algorithms, such as depth and ancestry queries, for trees of any depth.

Following one parent per pass would take one pass per node in the longest chain. Instead, each task
compresses the paths within its own id range, which reduces the problem to a much smaller set of *hubs*:
nodes referenced from other range partitions. If ids are uncorrelated with ancestry and this does not
help, hubs are sampled by hash instead, and a few passes of pointer doubling link every node to one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.operators.groups import apply_per_group
from perfdelta.operators.joins import broadcast_if_small
from perfdelta.settings import get_rows_per_task, compute_partition_count
from perfdelta.sources.folders import materialize, materialize_table

HUB_SPACING = 16
"""One in this many nodes is sampled as a hub."""

_ENTER, _LEAVE = 0, 1


@dataclass(frozen=True)
class ChainResolver:
    """Resolves each node to the terminal node of its chain, summing weights along the path.

    A link table has one row per node: the ``key`` columns, the same columns prefixed with ``next_``,
    the integer ``weights`` and a ``done`` flag that is true when ``next_`` is the terminal node. A
    terminal node links to itself with zero weight.
    """

    key: Sequence[str]
    weights: Sequence[str] = ()

    @property
    def _next(self) -> list[str]:
        return [f"next_{column}" for column in self.key]

    def follow(self, links: DataFrame) -> DataFrame:
        """Link every node directly to its terminal node. Nodes that only reach a cycle are dropped."""
        links = materialize(links)
        link_count = links.count()
        return self._follow(
            links, link_count, compute_partition_count(links.sparkSession, link_count)
        )

    def _follow(
        self, links: DataFrame, link_count: int, num_partitions: int
    ) -> DataFrame:
        compressed = links.repartitionByRange(num_partitions, *self.key).mapInPandas(
            self._shortcut, links.schema
        )
        if num_partitions == 1:
            return compressed.where("done")
        compressed = materialize(compressed)
        rows_per_task = get_rows_per_task(links.sparkSession)
        hubs = self._linked_to(compressed)
        hub_count = hubs.count()
        if hub_count > max(link_count / 2, rows_per_task):
            compressed = self._double(compressed, salt=link_count)
            hubs = self._linked_to(compressed)
            hub_count = hubs.count()
        if hub_count == 0:
            return compressed.where("done")
        resolved_hubs = self._follow(
            hubs, hub_count, math.ceil(hub_count / rows_per_task)
        )
        return self._jump(
            compressed, broadcast_if_small(resolved_hubs, hub_count), F.col("done")
        )

    def _linked_to(self, links: DataFrame) -> DataFrame:
        """Return the links whose source is the target of an unresolved link."""
        targets = links.where("NOT done").select(*self._next).distinct().toDF(*self.key)
        return materialize(links.join(targets, list(self.key), "left_semi"))

    def _shortcut(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compress paths within one partition until each link reaches a terminal node or leaves the partition."""
        frames = list(batches)
        if not frames:
            return
        nodes = pd.concat(frames, ignore_index=True)
        index = pd.MultiIndex.from_frame(nodes[list(self.key)])
        successors = np.where(
            nodes["done"],
            -1,
            index.get_indexer(pd.MultiIndex.from_frame(nodes[self._next])),
        )
        last_visited = np.arange(len(nodes))
        weights = nodes[list(self.weights)].to_numpy("int64", copy=True)
        for _ in range(len(nodes).bit_length()):
            active = np.flatnonzero(successors >= 0)
            targets = successors[active]
            weights[active] += weights[targets]
            last_visited[active], successors[active] = (
                last_visited[targets],
                successors[targets],
            )
        pointers = {
            column: nodes[column].to_numpy()[last_visited]
            for column in [*self._next, "done"]
        }
        yield nodes.assign(**pointers, **dict(zip(self.weights, weights.T)))[
            successors < 0
        ]

    def _double(self, links: DataFrame, salt: int) -> DataFrame:
        """Apply pointer doubling until every link points to a terminal node or a sampled hub.

        If a pass makes no progress, the pending links all lead into cycles and are dropped.
        """
        stop_condition = F.col("done") | (
            F.pmod(F.xxhash64(F.lit(salt), *self._next), F.lit(HUB_SPACING)) == 0
        )
        previous_count = None
        pending_count = links.where(~stop_condition).count()
        while pending_count not in (0, previous_count):
            links = materialize_table(self._jump(links, links, stop_condition))
            previous_count = pending_count
            pending_count = links.where(~stop_condition).count()
        return links.where(stop_condition)

    def _jump(
        self, links: DataFrame, next_links: DataFrame, stop_condition: Column
    ) -> DataFrame:
        """Extend each link that does not meet ``stop_condition`` by joining its target to ``next_links``."""
        join_conditions = [
            F.col(f"near.next_{column}") == F.col(f"far.{column}")
            for column in self.key
        ]
        extended = (
            links.where(~stop_condition)
            .alias("near")
            .join(next_links.alias("far"), join_conditions)
            .selectExpr(
                *(f"near.{column}" for column in self.key),
                *(f"far.{column}" for column in [*self._next, "done"]),
                *(
                    f"near.{weight} + far.{weight} AS {weight}"
                    for weight in self.weights
                ),
            )
        )
        return links.where(stop_condition).unionByName(extended)


def euler_tour(nodes: DataFrame) -> DataFrame:
    """Compute the Euler tour of a forest (id, parent_id), returning id, root_id, depth, enter and leave.

    ``enter`` and ``leave`` are the node's entry and exit times in a depth-first traversal of its tree,
    so its descendants are the nodes of that tree whose ``enter`` falls between the two
    (Tarjan and Vishkin, 1985). Roots have a null parent. Nodes with no path to a root are dropped.
    """
    nodes = materialize(nodes)
    children = nodes.where(F.col("parent_id").isNotNull())
    with_sibling = apply_per_group(
        children,
        ["parent_id"],
        lambda groups, df: groups.previous(df, ["id"], F.col("id"), "sibling"),
    )
    last_children = (
        children.groupBy("parent_id").agg(F.max("id")).toDF("id", "last_child")
    )
    adjacency = (
        nodes.where(F.col("parent_id").isNull())
        .unionByName(with_sibling, allowMissingColumns=True)
        .join(last_children, "id", "left")
    )
    tour_links = adjacency.select("id", F.inline(F.array(_enter_link(), _leave_link())))
    resolved_links = ChainResolver(["id", "side"], ["step", "depth"]).follow(tour_links)
    return resolved_links.groupBy("id").agg(
        F.max("next_id").alias("root_id"),
        F.max("depth").alias("depth"),
        F.min("step").alias("enter"),
        F.max("step").alias("leave"),
    )


def _enter_link() -> Column:
    """Link a node's entry to the preceding tour step: its previous sibling's exit, or else its parent's entry."""
    is_root = F.col("parent_id").isNull()
    return F.struct(
        F.lit(_ENTER).alias("side"),
        F.coalesce("sibling", "parent_id", "id").alias("next_id"),
        F.when(F.col("sibling").isNull(), _ENTER).otherwise(_LEAVE).alias("next_side"),
        (~is_root).cast("bigint").alias("step"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("done"),
    )


def _leave_link() -> Column:
    """Link a node's exit to the preceding tour step: its last child's exit, or its own entry if it is a leaf."""
    return F.struct(
        F.lit(_LEAVE).alias("side"),
        F.coalesce("last_child", "id").alias("next_id"),
        F.when(F.col("last_child").isNull(), _ENTER)
        .otherwise(_LEAVE)
        .alias("next_side"),
        F.lit(1).cast("bigint").alias("step"),
        F.lit(-1).cast("bigint").alias("depth"),
        F.lit(False).alias("done"),
    )
