"""Compare the operators with plain Python reference implementations on adversarial inputs."""

import random
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from perfdelta.operators import joins
from perfdelta.operators.components import connected_components
from perfdelta.operators.forest import euler_tour
from perfdelta.operators.groups import (
    apply_per_group,
    running_count,
    running_min,
    running_sum,
    split_by_group_size,
)
from perfdelta.operators.layout import PartitionLayout
from perfdelta.operators.numbering import number_rows
from perfdelta.operators.segmentation import segment_series
from perfdelta.operators.set_similarity import JaccardMatcher
from perfdelta.operators.threshold_search import find_first_at_most
from perfdelta.settings import BROADCAST_ROWS_CONF
from tests.support import (
    group_rows,
    collect_rows,
    session_settings,
    small_task_session_settings,
    collect_sorted_values,
)


def compute_expected_components(edges) -> dict[int, int]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("task_rows", [None, 25], ids=["whole", "sliced"])
def test_group_operations(spark, task_rows):
    rng = random.Random(0)
    data = [
        (rng.choice([None, None, 1, 1, n % 20]), n, float(rng.randrange(30)))
        for n in range(300)
    ]
    input_df = spark.createDataFrame(data, "key int, place int, value double")

    def add_group_stats(groups, df):
        value = F.col("value")
        df = groups.running(
            df,
            ["place"],
            total=running_sum(value),
            low=running_min(value, inclusive=False),
        )
        return groups.quantiles(
            groups.recent(df, ["place"], value, 3, "last"),
            "value",
            median=0.5,
            high=0.9,
        )

    with small_task_session_settings(spark, task_rows):
        assert (split_by_group_size(input_df, ["key"]).oversized is None) == (
            task_rows is None
        )
        actual = sorted(
            collect_rows(apply_per_group(input_df, ["key"], add_group_stats)),
            key=lambda row: row["place"],
        )
    assert len(actual) == len(data)
    for rows in group_rows(actual, ["key"]).values():
        values = [row["value"] for row in rows]
        assert [row["total"] for row in rows] == list(accumulate(values))
        assert [row["low"] for row in rows] == [None, *accumulate(values[:-1], min)]
        assert [row["last"] for row in rows] == [
            values[max(n - 2, 0) : n + 1] for n in range(len(values))
        ]
        assert all(
            [row["median"], row["high"]]
            == pytest.approx(np.quantile(values, [0.5, 0.9]))
            for row in rows
        )


def test_group_of_identical_rows_is_split_across_partitions(spark):
    duplicates_df = spark.range(4000).select(
        F.lit(1).alias("key"), F.lit(0.5).alias("value")
    )
    with small_task_session_settings(spark, 100):
        split = split_by_group_size(duplicates_df, ["key"])
    ranked_df = split.oversized_groups.running(
        split.oversized, ["value"], rank=running_count()
    )
    assert collect_sorted_values(ranked_df, "rank") == list(range(1, 4001))
    assert (
        max(
            collect_sorted_values(
                ranked_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 1000
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = number_rows(
            spark.range(500).repartition(5), [F.desc("id")], "place", after=2**40
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert collect_sorted_values(numbered_df, "id", "place") == [
            (n, 2**40 + 500 - n) for n in range(500)
        ]


def test_cross_join_dimension_spanning_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PAGE", 4)
    joined_df = joins.cross_join_dimension(
        spark.range(3), spark.range(21).toDF("other")
    )
    assert collect_sorted_values(joined_df, "id", "other") == [
        (a, b) for a in range(3) for b in range(21)
    ]


@pytest.mark.parametrize(
    "shuffled", [False, True], ids=["ids in order", "ids at random"]
)
def test_euler_tour_of_deep_forest_with_cycle(spark, shuffled):
    rng = random.Random(0)
    parents = [None] + [
        max(node - rng.choice([1] * 9 + [4]), 0) for node in range(1, 600)
    ]
    parents[400:406] = [None, 400, 401, 402, 403, 404]
    parents += [699, *range(600, 699), 650]
    ids = [
        rng.getrandbits(64) - 2**63 if shuffled else node
        for node in range(len(parents))
    ]

    root_paths = {}
    for node in range(600):
        root_paths[node] = [*root_paths.get(parents[node], []), node]
    expected = [
        (
            ids[node],
            ids[path[0]],
            len(path) - 1,
            sum(node in other_path for other_path in root_paths.values()),
        )
        for node, path in root_paths.items()
    ]
    nodes = [
        (ids[node], None if parent is None else ids[parent])
        for node, parent in enumerate(parents)
    ]
    with small_task_session_settings(spark, 200):
        tour_df = euler_tour(
            spark.createDataFrame(nodes, "id bigint, parent_id bigint")
        )
        subtree_sizes_df = tour_df.withColumn(
            "size", F.expr("(leave - enter + 1) div 2")
        )
        assert collect_sorted_values(
            subtree_sizes_df, "id", "root_id", "depth", "size"
        ) == sorted(expected)


def test_connected_components_of_long_paths_and_stars(spark):
    nodes = random.Random(0).sample(range(400), 400)
    path_edges = [
        edge for index, edge in enumerate(zip(nodes, nodes[1:])) if index % 150
    ]
    edges = path_edges + [(999, leaf) for leaf in range(500, 560)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == compute_expected_components(edges)


@pytest.mark.parametrize("large_bucket", [1, 12, 1000])
def test_spanning_edges_yield_same_components_as_all_similar_pairs(spark, large_bucket):
    rng = random.Random(large_bucket)
    sets = {
        item: {
            *rng.sample(range(item // 40 * 4, item // 40 * 4 + 5), rng.randrange(5)),
            *(
                100 + item // 3 * 4 + rng.randrange(12)
                for _ in range(rng.randrange(12))
            ),
        }
        for item in range(240)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 4 * len(sets[a] & sets[b]) >= max(len(sets[a] | sets[b]), 8)
    ]
    members_df = spark.createDataFrame(
        [(item, bucket) for item in sets for bucket in sets[item]],
        "item int, bucket int",
    )
    edges = (
        JaccardMatcher(2, Fraction(1, 4), large_bucket)
        .spanning_edges(members_df)
        .collect()
    )
    assert compute_expected_components(edges) == compute_expected_components(
        similar_pairs
    )
    assert len(set(compute_expected_components(similar_pairs).values())) > 3


def test_items_sharing_large_buckets_get_one_edge_each(spark):
    members_df = spark.range(30_000).selectExpr(
        "id AS item", "explode(array(1, 2, 3)) AS bucket"
    )
    assert (
        JaccardMatcher(2, Fraction(1, 4)).spanning_edges(members_df).count()
        == 30_000 - 1
    )


def test_segmentation_preserves_long_constant_segment_over_many_passes(spark):
    points_df = spark.range(50).selectExpr(
        "1 AS series", "id AS at", "pow(4, greatest(id div 2 - 9, 0)) AS value"
    )
    with small_task_session_settings(spark, 4):
        segments = collect_sorted_values(
            segment_series(points_df, ["series"], 0.02), "first", "last", "mean"
        )
    assert segments == [
        (0, 19, 1),
        *((2 * step + 18, 2 * step + 19, 4**step) for step in range(1, 16)),
    ]


def test_multilevel_threshold_search_matches_linear_scan(spark):
    rng = random.Random(0)
    lengths = {None: 60, 1: 3}
    series = {
        key: [rng.choice([None, rng.random()]) for _ in range(lengths[key])]
        for key in lengths
    }
    values = [
        (key, position, value)
        for key in series
        for position, value in enumerate(series[key])
    ]
    probes = [
        (key, start, rng.random() ** 3)
        for key in series
        for start in range(len(series[key]) + 1)
    ]

    def find_by_linear_scan(key, start, threshold):
        matches = (
            position
            for position, value in enumerate(series[key])
            if value is not None and value <= threshold
        )
        return next((position for position in matches if position >= start), None)

    actual_df = find_first_at_most(
        spark.createDataFrame(values, "key int, position bigint, value double"),
        spark.createDataFrame(probes, "key int, start bigint, threshold double"),
        ["key"],
        fan_out=4,
    )
    assert {tuple(row) for row in actual_df.collect()} == {
        (*probe, find_by_linear_scan(*probe)) for probe in probes
    }


def test_large_unrelated_buckets_match_only_injected_near_duplicates(spark):
    rng = random.Random(0)
    members = [
        (item, bucket) for bucket in range(120) for item in rng.sample(range(600), 90)
    ]
    members += [
        (item + 1000, bucket) for item, bucket in members if item < 5 and bucket % 20
    ]
    edges_df = JaccardMatcher(3, Fraction(3, 5)).spanning_edges(
        spark.createDataFrame(members, "item long, bucket long")
    )
    assert {frozenset(edge) for edge in edges_df.collect()} == {
        frozenset((item, item + 1000)) for item in range(5)
    }


@pytest.mark.parametrize("words, most", [(1, 5000), (1000, 600)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, words, most
):
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    with session_settings(spark, {BROADCAST_ROWS_CONF: words}):
        candidate_ids = collect_sorted_values(
            joins.prefilter_by_bitmap(df, df.filter("id % 10 = 0").select("key")), "id"
        )
    assert set(range(0, 5000, 10)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) <= most


def test_collect_matches_returns_balanced_partitions_in_key_order(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, NULL, id) AS system", "id")
    lookup_df = spark.createDataFrame(
        [(None, 7, "a"), (None, 7, "b"), (1, 8, "c")],
        "system long, id long, found string",
    )
    with small_task_session_settings(spark, 250):
        matches_df = joins.collect_matches(df, lookup_df, ["system", "id"], "found")
    rows = collect_rows(matches_df.withColumn("task", F.spark_partition_id()))
    assert [row["id"] for row in rows] == list(range(4000))
    assert {row["id"]: sorted(row["found"]) for row in rows if row["found"]} == {
        7: ["a", "b"]
    }
    assert max(map(len, group_rows(rows, ["task"]).values())) < 500


def test_partition_layout_splits_skewed_key_and_colocates_small_groups(spark):
    df = spark.range(8000).selectExpr(
        "if(id < 6000, NULL, id div 100) AS system",
        "if(id < 3000, NULL, id div 5) AS commit",
        "id",
    )
    with small_task_session_settings(spark, 500):
        layout = PartitionLayout(
            df.groupBy("system", "commit").count(), "system", "commit", spread_by="id"
        )
    partitioned_rows = collect_rows(
        layout.deal(df).withColumn("task", F.spark_partition_id())
    )
    assert collect_sorted_values(partitioned_rows, "id") == list(range(8000))
    partitions = group_rows(partitioned_rows, ["task"])
    assert len(partitions) == 16 and max(map(len, partitions.values())) < 650
    assert len(group_rows(partitioned_rows, ["task", "system"])) < 16 + 21
    assert (
        len(
            group_rows(
                [row for row in partitioned_rows if row["commit"]], ["task", "commit"]
            )
        )
        == 1000
    )
