"""Near-duplicate clustering with MinHash LSH, verified against the full shingle sets.

1. Sketch every text in one scan. Texts with equal shingle sets collapse to one *node*, keyed by their lowest id.
2. Connect the nodes in each LSH bucket to its lowest node, the *hub*. This creates at most one edge per node
   and band, regardless of bucket size. A hub and its neighbours form a *star*.
3. Compare the hub with the rest of its star, then use each following node as the hub for the nodes not yet in
   its component. Two nodes can thus be linked even if neither is similar to the first hub.
4. Split stars that are too large for one task into salt buckets (the ``lane`` column). If a star still spans
   several components afterwards, compare the nodes outside its largest component with every salt bucket, so
   that salting loses no links.
5. Before that second pass, prune the nodes with too many unshared shingles to reach the threshold. A star
   whose nodes share only boilerplate therefore takes linear time.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    slice_batches_by_size,
    map_text_batches,
    sizes_to_offsets,
    run_starts,
)
from perfdelta.llm.corpus import ROW_KEY, join_by_row_key, select_keyed_texts
from perfdelta.llm.minhash import SKETCH_SCHEMA, MinHash
from perfdelta.operators.components import connected_components
from perfdelta.operators.joins import join_dimension, join_salted
from perfdelta.sources.folders import materialize_table

SALT_BUCKET_BYTES = 1 << 20

NODE_BYTES = 2048
"""Per-node overhead added to each text's size, so the byte budget also limits the nodes per salt bucket."""

_SHINGLE_MEMBERSHIP_SCHEMA = (
    "shingle long, lowest long, highest long, node long, size long"
)


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    lane_bytes: int = SALT_BUCKET_BYTES,
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_shingles``, ``component_id`` (the lowest linked id) and ``kept`` for every row.

    Rows with no words, a null text or a null id are never linked and always kept. Rows that share an id each
    get a result but count as one document. The similarity threshold is inclusive. Texts are never truncated,
    other columns are ignored, and empty input gives empty output. ``lane_bytes`` only affects task size.
    """
    weighted_texts = select_keyed_texts(documents).withColumn(
        "weight", F.octet_length("text") + NODE_BYTES
    )
    sketches = materialize_table(
        map_text_batches(weighted_texts, minhash.sketch, SKETCH_SCHEMA)
    )
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    representative = F.min(
        F.struct(F.col("doc_id").alias("node"), "text_hash", "weight", "buckets")
    ).alias("lowest")
    fingerprint_groups = (
        sketches.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(representative, F.count("*").alias("count"))
    )
    nodes = materialize_table(
        fingerprint_groups.select("fingerprint", "count", "lowest.*")
    )

    components = _find_duplicate_components(documents, nodes, minhash, lane_bytes)
    node_components = _with_component(
        nodes.select("fingerprint", "count", "node"), components
    )
    node_components = materialize_table(
        node_components.filter(
            (F.col("count") > 1) | (F.col("component") != F.col("node"))
        )
    )
    fingerprints = sketches.select(*ROW_KEY, "n_shingles", "fingerprint")
    labelled = join_dimension(
        fingerprints.filter(is_linkable),
        node_components,
        "fingerprint",
        "doc_id",
        "left",
        counts=node_components,
    )
    component_id = F.coalesce("component", "doc_id")
    return labelled.unionByName(
        fingerprints.filter(~is_linkable), allowMissingColumns=True
    ).select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated on ``doc_id`` and ``text``."""
    key_counts = (
        find_near_duplicates(documents, minhash).groupBy(*ROW_KEY, "kept").count()
    )
    duplicate_keys = materialize_table(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_documents = join_by_row_key(documents, duplicate_keys, "left_anti")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_documents
    return unique_documents.union(
        join_by_row_key(documents, kept_duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct (hub, node, weight) edges of all multi-node LSH buckets, including hub self-loops."""
    node_buckets = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("count")
    )
    shared_buckets = materialize_table(buckets.filter(F.col("count") > 1))
    return (
        join_dimension(
            node_buckets, shared_buckets, "bucket", "node", counts=shared_buckets
        )
        .select("hub", "node", "weight")
        .distinct()
    )


def merge_similar_sets(
    sets: list[np.ndarray],
    components: np.ndarray,
    hubs: Iterable[int],
    threshold: Fraction,
) -> np.ndarray:
    """Merge each hub's component with those of all similar sets, and return the updated component labels."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    components = components.copy()
    is_pending = np.ones(len(sets), bool)
    for hub in hubs:
        is_pending[hub] = False
        is_candidate = is_pending & (components != components[hub])
        if not is_candidate.any():
            continue
        in_hub = np.zeros(len(unique_shingles), np.int32)
        in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            in_hub.take(shingle_ids), offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        is_similar = (
            intersection_sizes * threshold.denominator
            >= threshold.numerator * (sizes + sizes[hub] - intersection_sizes)
        )
        matched_components = components[is_similar]
        components[np.isin(components, matched_components, kind="sort")] = (
            matched_components.min()
        )
    return components


def _find_duplicate_components(
    documents: DataFrame, nodes: DataFrame, minhash: MinHash, lane_bytes: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each node with a verified link."""
    edges = materialize_table(build_star_edges(nodes))
    candidate_keys = nodes.join(edges, "node", "left_semi").select(
        F.col("node").alias("doc_id"), "text_hash"
    )
    candidate_texts = select_keyed_texts(
        join_by_row_key(documents, materialize_table(candidate_keys), "left_semi")
    )
    texts = materialize_table(
        candidate_texts.select(F.col("doc_id").alias("node"), "text").distinct()
    )

    n_salts = _salt_count(F.sum("weight"), F.count("*"), lane_bytes)
    stars = edges.groupBy("hub").agg(
        n_salts.alias("lanes"), F.count("*").alias("count")
    )
    salted_stars = materialize_table(stars.filter(F.col("lanes") > 1))
    members = join_dimension(
        edges, salted_stars, "hub", "node", "left", counts=salted_stars
    ).fillna(1, ["lanes"])
    node_salts = F.when(F.col("node") == F.col("hub"), _all_salts("lanes")).otherwise(
        F.array(_assign_salt("lanes"))
    )
    assignments = members.withColumn("lane", F.explode(node_salts)).withColumn(
        "component", F.col("node")
    )
    links = materialize_table(
        _verify_candidate_pairs(
            assignments.withColumn("leads", F.lit(True)), texts, minhash
        )
    )
    components = materialize_table(connected_components(links))
    if salted_stars.isEmpty():
        return components

    unresolved = _find_unresolved_members(
        _with_component(members.filter(F.col("lanes") > 1), components), lane_bytes
    )
    if not unresolved.isEmpty():
        unresolved = _find_unresolved_members(
            unresolved.join(
                _find_unmatchable_nodes(unresolved, texts, minhash), "node", "left_anti"
            ),
            lane_bytes,
        )
    if unresolved.isEmpty():
        return components
    second_pass_links = materialize_table(
        _verify_candidate_pairs(_second_seats(unresolved), texts, minhash)
    )
    return (
        components
        if second_pass_links.isEmpty()
        else connected_components(links.union(second_pass_links))
    )


def _find_unresolved_members(members: DataFrame, lane_bytes: int) -> DataFrame:
    """Return the members of multi-component stars, with ``outsider`` set for those outside the largest component.

    ``lanes`` is the salt count for all of a star's members, and ``outer_lanes`` for its ``outsider`` members.
    """
    members = materialize_table(members.select("hub", "node", "weight", "component"))
    component_stats = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    largest = F.max(F.struct("weight", "component"))
    stars = component_stats.groupBy("hub").agg(
        largest["component"].alias("largest"),
        F.sum("count").alias("count"),
        _salt_count(F.sum("weight"), F.sum("count"), lane_bytes).alias("lanes"),
        _salt_count(
            F.sum("weight") - largest["weight"], F.sum("count"), lane_bytes
        ).alias("outer_lanes"),
    )
    stars = materialize_table(stars.filter(F.col("outer_lanes") > 0))
    joined = join_dimension(members, stars, "hub", "node", counts=stars)
    return materialize_table(
        joined.withColumn("outsider", F.col("component") != F.col("largest"))
    )


def _find_unmatchable_nodes(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``outsider`` nodes that share too few shingles with all other components combined to match any."""
    nodes = (
        members.groupBy("node", "component")
        .agg(F.bool_or("outsider").alias("outsider"))
        .join(texts, "node")
    )

    def compute_memberships(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _compute_shingle_membership(batch, minhash)
            for batch in slice_batches_by_size(batches)
        )

    memberships = materialize_table(
        nodes.mapInArrow(compute_memberships, _SHINGLE_MEMBERSHIP_SCHEMA)
    )
    shingles = memberships.groupBy("shingle").agg(
        (F.min("lowest") == F.max("highest")).alias("private"),
        F.count("node").alias("count"),
    )
    unshared_shingles = materialize_table(
        shingles.filter(F.col("private") & (F.col("count") > 0))
    )
    node_shingles = memberships.filter(F.col("node").isNotNull())
    unshared_counts = (
        join_dimension(
            node_shingles,
            unshared_shingles,
            "shingle",
            "node",
            counts=unshared_shingles,
        )
        .groupBy("node", "size")
        .count()
    )
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    return unshared_counts.filter(
        (F.col("size") - F.col("count")) * denominator < F.col("size") * numerator
    ).select("node")


def _compute_shingle_membership(
    nodes: pa.RecordBatch, minhash: MinHash
) -> pa.RecordBatch:
    """Return each shingle in the batch with the lowest and highest component that contains it.

    Every shingle gets at least one row. If it occurs in only one component of the batch, each ``outsider``
    node that contains it gets a row with ``node`` set. In all other rows ``node`` is null.
    """
    sets = minhash.shingle_sets(nodes["text"])
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets).view(np.int64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    node_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = run_starts(hashes)
    components = nodes["component"].to_numpy()[node_indices]
    run_lengths = np.diff(starts, append=len(hashes))
    min_component, max_component = (
        np.repeat(ufunc.reduceat(components, starts), run_lengths)
        for ufunc in (np.minimum, np.maximum)
    )
    emit_node = (min_component == max_component) & nodes["outsider"].to_numpy(
        zero_copy_only=False
    )[node_indices]
    node_ids = pa.array(nodes["node"].to_numpy()[node_indices], mask=~emit_node)
    columns = {
        "shingle": hashes,
        "lowest": min_component,
        "highest": max_component,
        "node": node_ids,
        "size": sizes[node_indices],
    }
    return pa.record_batch(columns).take(np.union1d(starts, np.flatnonzero(emit_node)))


def _second_seats(members: DataFrame) -> DataFrame:
    """Assign second-pass salts, pairing each bucket of a star's ``outsider`` nodes, as hubs, with each member bucket."""

    def with_salt(
        df: DataFrame, outer_salt: Column, inner_salt: Column, is_hub: bool
    ) -> DataFrame:
        salted = df.select(
            "*",
            outer_salt.alias("outer"),
            inner_salt.alias("inner"),
            F.lit(is_hub).alias("leads"),
        )
        return salted.withColumn(
            "lane", F.col("outer") * F.col("lanes") + F.col("inner")
        )

    hub_assignments = with_salt(
        members.filter("outsider"),
        _assign_salt("outer_lanes"),
        F.explode(_all_salts("lanes")),
        is_hub=True,
    )
    return hub_assignments.union(
        with_salt(
            members,
            F.explode(_all_salts("outer_lanes")),
            _assign_salt("lanes"),
            is_hub=False,
        )
    )


def _verify_candidate_pairs(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the nodes within each salt bucket of a star and return the verified links (a, b) between components."""

    def verify_buckets(salt_buckets: pa.Array) -> pa.RecordBatch:
        old_labels, is_hub, bucket_texts = salt_buckets.flatten().flatten()
        old_labels = old_labels.to_numpy()
        is_hub = is_hub.to_numpy(zero_copy_only=False)
        sets = minhash.shingle_sets(bucket_texts)
        new_labels = old_labels.copy()
        for start, stop in pairwise(
            sizes_to_offsets(salt_buckets.value_lengths().to_numpy())
        ):
            hubs = np.flatnonzero(is_hub[start:stop])
            new_labels[start:stop] = merge_similar_sets(
                sets[start:stop], old_labels[start:stop], hubs, minhash.exact_threshold
            )
        return pa.record_batch(
            {
                "a": new_labels[new_labels != old_labels],
                "b": old_labels[new_labels != old_labels],
            }
        )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                batch["weight"].to_numpy(), SLICE_BYTES
            ):
                yield verify_buckets(batch["members"][start:stop])

    members = F.sort_array(
        F.collect_list(F.struct("component", "leads", "text"))
    ).alias("members")
    salt_buckets = (
        join_salted(assignments, texts, "node", spread_by="lane")
        .repartition("hub", "lane")
        .groupBy("hub", "lane")
    )
    return salt_buckets.agg(members, F.sum("weight").alias("weight")).mapInArrow(
        verify_batches, "a long, b long"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _salt_count(weight: Column, n_nodes: Column, lane_bytes: int) -> Column:
    return F.least(F.ceil(weight / lane_bytes), n_nodes - 1)


def _assign_salt(salt_count_col: str) -> Column:
    """Salt by hub and node, so overlapping stars split differently and together connect a large component."""
    return F.pmod(F.xxhash64("hub", "node"), F.col(salt_count_col))


def _all_salts(salt_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(salt_count_col) - 1)
