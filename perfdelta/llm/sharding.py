"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Documents and each shard's virtual nodes are hashed onto a ring. In ring order, each document is assigned
to the next node clockwise whose shard is not yet full. No shard can exceed its capacity, and adding a
shard reassigns little more than that shard's share of the documents.

The algorithm is sequential, but only needs counts. The ring is split into *cells* that each lie between
two nodes and fit in one task. Spark counts the documents per cell, the driver uses those counts to map
each cell's rank ranges to shards, and Spark ranks the documents within their cells.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.llm.batches import sizes_to_offsets
from perfdelta.llm.ranges import with_range_index
from perfdelta.operators.joins import broadcast_if_small
from perfdelta.settings import compute_partition_count

_POSITION_BITS = 53


class ShardSegment(NamedTuple):
    """A run of a cell's documents starting at ``first_rank``, mapped to shard slots starting at ``first_slot``."""

    cell: int
    first_rank: int
    size: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded shard sizes.

    ``slack`` is the fraction by which a shard may exceed the mean size. With zero slack, sizes differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack that is not negative"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted virtual node positions in [0, 1) and the shard of each node."""
        names = (
            f"{shard}/{node}"
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        digests = b"".join(
            hashlib.blake2b(name.encode(), digest_size=8).digest() for name in names
        )
        positions = (
            np.frombuffer(digests, "<u8") >> (64 - _POSITION_BITS)
        ) / 2**_POSITION_BITS
        sort_order = np.argsort(positions, kind="stable")
        return positions[sort_order], sort_order // self.virtual_nodes

    def capacities(self, total: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * total / self.shards)] * self.shards
        return [
            total // self.shards + (shard < total % self.shards)
            for shard in range(self.shards)
        ]

    def fill(
        self, cell_starts: np.ndarray, cell_counts: Mapping[int, int]
    ) -> Iterator[ShardSegment]:
        """Yield shard assignments, given each cell's start position and document count."""
        positions, node_shards = self.nodes()
        capacities = self.capacities(sum(cell_counts.values()))
        loads = [0] * self.shards
        node = 0
        for cell, count in sorted(cell_counts.items()):
            # Nodes skipped for an earlier cell are still full, so there is no need to revisit them.
            node = max(node, np.searchsorted(positions, cell_starts[cell], "right"))
            n_assigned = 0
            while n_assigned < count:
                shard = int(node_shards[node % len(node_shards)])
                size = min(count - n_assigned, capacities[shard] - loads[shard])
                if size == 0:
                    node += 1
                    continue
                yield ShardSegment(cell, n_assigned, size, shard, loads[shard])
                n_assigned += size
                loads[shard] += size


def ring_position(doc_id: Column) -> Column:
    """Hash a document id to a ring position in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(doc_id.cast("long")), 64 - _POSITION_BITS
    ) / float(2**_POSITION_BITS)


def assign_shards(documents: DataFrame, ring: HashRing) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (the zero-based index within the shard).

    The ring position depends only on ``doc_id``, so a frequent source or text does not cause skew.
    Every row gets a unique slot, including duplicates and rows with a null id or text. Rows with the same
    id are ordered by text. Text length is ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    n_partitions = compute_partition_count(spark, documents.count())
    bounds = np.union1d(ring.nodes()[0], np.arange(1, n_partitions) / n_partitions)
    positioned_df = documents.select(
        F.struct("*").alias("row"), ring_position(F.col("doc_id")).alias("position")
    )
    bucketed_df = with_range_index(positioned_df, "position", bounds, "cell")
    cell_counts = dict(bucketed_df.groupBy("cell").count().collect())
    routing_df = _build_routing_table(
        spark, list(ring.fill(np.append(0.0, bounds), cell_counts)), n_partitions
    )

    cell_window = Window.partitionBy("task", "cell").orderBy(
        "position", "row.doc_id", "row.text"
    )
    segment = F.element_at(
        F.filter("stretches", lambda segment: segment["first_rank"] <= F.col("rank")),
        -1,
    )
    slot = segment["first_slot"] + F.col("rank") - segment["first_rank"]
    return (
        bucketed_df.join(
            broadcast_if_small(routing_df, len(cell_counts) + ring.shards), "cell"
        )
        .repartitionById(n_partitions, "task")
        .withColumn("rank", F.row_number().over(cell_window) - 1)
        .select(
            F.col("row")
            .withField("shard", segment["shard"].cast("int"))
            .withField("slot", slot)
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(documents: DataFrame, path: str, ring: HashRing) -> DataFrame:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``, and read it back."""
    sharded_df = assign_shards(documents, ring)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _build_routing_table(
    spark: SparkSession, segments: list[ShardSegment], n_partitions: int
) -> DataFrame:
    """Map each cell to its segments and task. Each task gets adjacent slots so that it writes few files."""
    columns = dict(
        zip(
            ShardSegment._fields,
            np.array(segments, np.int64).reshape(-1, len(ShardSegment._fields)).T,
        )
    )
    shard_starts = sizes_to_offsets(
        np.bincount(columns["shard"], columns["size"]).astype(np.int64)
    )
    relative_offsets = (shard_starts[columns["shard"]] + columns["first_slot"]) / max(
        shard_starts[-1], 1
    )
    segments_df = spark.createDataFrame(
        pa.table(
            {**columns, "task": (relative_offsets * n_partitions).astype(np.int32)}
        )
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("first_rank", "shard", "first_slot"))
    )
    return segments_df.groupBy("cell").agg(
        F.min_by("task", "first_rank").alias("task"), sorted_segments.alias("stretches")
    )
