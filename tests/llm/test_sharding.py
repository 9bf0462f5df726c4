import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from perfdelta.llm import jobs
from perfdelta.llm.sharding import HashRing, assign_shards, ring_position, write_shards
from tests.llm.support import collect_multiset, collect_by_id, make_documents


def copies(spark, num_rows):
    return spark.range(num_rows).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )


def reference_shard_assignments(documents_df, ring):
    """Assign each document to the next clockwise shard with capacity (consistent hashing with bounded loads)."""
    positions, node_shards = ring.nodes()
    keys = sorted(
        documents_df.select(ring_position(F.col("doc_id")), "doc_id").collect()
    )
    capacities = ring.capacities(len(keys))
    loads = Counter()
    assignments = {}
    for position, doc_id in keys:
        start = bisect_right(positions, position)
        candidate_shards = (
            node_shards[(start + step) % len(node_shards)]
            for step in range(len(node_shards))
        )
        shard = next(
            shard for shard in candidate_shards if loads[shard] < capacities[shard]
        )
        assignments[doc_id] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


def collect_shard_assignments(df):
    return {doc_id: (row.shard, row.slot) for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize(
    "ring",
    [
        HashRing(16),
        HashRing(5, virtual_nodes=1),
        HashRing(4, 3, slack=0.1),
        HashRing(1),
    ],
)
def test_shard_assignments_match_reference(spark, ring):
    documents_df = copies(spark, 2003)
    assert collect_shard_assignments(
        assign_shards(documents_df, ring)
    ) == reference_shard_assignments(documents_df, ring)


def test_shard_assignments_are_independent_of_partition_count(spark, as_if_large):
    documents_df = copies(spark, 300)
    assert collect_shard_assignments(
        assign_shards(documents_df, HashRing(3, 2))
    ) == reference_shard_assignments(documents_df, HashRing(3, 2))


def test_adding_shard_preserves_balance_and_reassigns_few_documents(spark):
    before, after = (
        collect_shard_assignments(
            assign_shards(copies(spark, 20_005), HashRing(num_shards))
        )
        for num_shards in (16, 17)
    )
    assert set(Counter(shard for shard, _ in before.values()).values()) == {1250, 1251}
    assert set(Counter(shard for shard, _ in after.values()).values()) == {1176, 1177}
    assert (
        sum(before[doc_id][0] != after[doc_id][0] for doc_id in before)
        < 1.6 * len(before) / 17
    )


def test_assigns_slot_to_every_edge_case_row(odd_documents, target):
    written_df = write_shards(
        odd_documents.withColumn("slot", F.lit("old")), target, HashRing(4)
    )
    assert collect_multiset(written_df.drop("shard", "slot")) == collect_multiset(
        odd_documents
    )
    assert sorted(collect_multiset(written_df, "shard", "slot").elements()) == [
        divmod(i, 4) for i in range(15)
    ]


def test_report_matches_expected_values(spark):
    report = collect_by_id(
        jobs.shard_documents(spark, {"documents": make_documents(spark, ["é😀", None])})
    )
    assert report[0][:4] == (0, 7, zlib.crc32("é😀".encode()), "rows")
    assert report[1][:4] == (1, 1, 0, "rows")
    assert {row[4:] for row in report.values()} == {(0, 0, None), (1, 0, None)}


def test_handles_empty_input(spark, no_documents):
    assert jobs.shard_documents(spark, {"documents": no_documents}).count() == 0
