"""Exact set similarity join that links items with similar bucket sets, without generating all pairs per bucket.

Each item's buckets are ranked from smallest to largest. The overlap of two items is bounded by the number
of buckets either has remaining from their first shared one, which prunes most pairs before they are generated
(the prefix and positional filters of Xiao et al., 2008). Each item also has a bitmap of its hashed buckets.
Every bit that differs between two bitmaps implies an unshared bucket, which prunes dissimilar
pairs before they are shuffled or counted (Sandes, Teodoro and Melo, 2020).

Large buckets are handled separately. For matches on large buckets, items in exactly the same ones
differ only in degree (total bucket count), and the item with the lowest degree is the most similar to
any other item. Only these representatives, called leaders, are compared; other items link to their leader.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.operators.groups import Groups, apply_per_group, running_count
from perfdelta.settings import compute_partition_count
from perfdelta.sources.folders import materialize

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches items with at least ``min_shared`` common buckets and a Jaccard similarity of at least ``min_share``.

    ``large_bucket`` is a size threshold that only selects which of the two exact methods handles a bucket.
    """

    min_shared: int
    min_share: Fraction
    large_bucket: int = 64

    def spanning_edges(self, memberships: DataFrame) -> DataFrame:
        """Return edges (a, b) with the same connected components as the full set of matching pairs.

        ``memberships`` must contain distinct (item, bucket) rows.
        """

        def rank_buckets(groups: Groups, df: DataFrame) -> DataFrame:
            largest_first = [F.desc("bucket_size"), F.desc("bucket")]
            ranked = groups.running(df, largest_first, left=running_count())
            return groups.totals(ranked, degree=F.count("*"), **_bitmap_words())

        bucket_sizes = materialize(
            memberships.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
        )
        ranked = materialize(
            apply_per_group(
                materialize(memberships.join(bucket_sizes, "bucket")),
                ["item"],
                rank_buckets,
            )
        )
        is_large = F.col("bucket_size") > self.large_bucket
        direct_matches = self._ties(ranked.filter(~is_large), ranked)
        return direct_matches.select("a", "b").unionByName(
            self._edges_through_leaders(ranked.filter(is_large))
        )

    def _ties(self, blocking_rows: DataFrame, memberships: DataFrame) -> DataFrame:
        """Return matches whose first shared bucket is in ``blocking_rows``, counting overlap over ``memberships``."""
        remaining = F.col("left")
        degree = F.col("degree")
        num_partitions = compute_partition_count(memberships.sparkSession)
        # Salt large buckets so that no single task has to compare an entire bucket.
        num_salts = F.least(
            F.ceil(F.col("bucket_size") / self.large_bucket), F.lit(num_partitions)
        )
        smaller_sets = blocking_rows.filter(
            self._tied(remaining, degree, degree)
        ).withColumn("lane", F.pmod(F.xxhash64("item"), num_salts))
        larger_sets = blocking_rows.filter(self._tied(remaining, remaining, degree))
        larger_sets = larger_sets.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        a_degree = F.col("a_degree")
        b_degree = F.col("b_degree")
        hamming_distance = sum(
            F.expr(f"bit_count(a_{word} ^ b_{word})") for word in _BITMAP_COLUMNS
        )
        candidates = (
            _alias_join_side(smaller_sets, "a")
            .repartition(num_partitions, "bucket", "lane")
            .join(_alias_join_side(larger_sets, "b"), ["bucket", "lane"])
            .filter("a_degree < b_degree OR (a_degree = b_degree AND a < b)")
            .filter(
                self._tied(
                    F.least(
                        "a_left", "b_left", (a_degree + b_degree - hamming_distance) / 2
                    ),
                    a_degree,
                    b_degree,
                )
            )
            .select("a", "b", a_degree, b_degree)
            .distinct()
        )
        return (
            candidates.join(memberships.selectExpr("item AS a", "bucket"), "a")
            .join(
                memberships.selectExpr("item AS b", "bucket"),
                ["b", "bucket"],
                "left_semi",
            )
            .groupBy(*candidates.columns)
            .agg(F.count("*").alias("shared"))
            .filter(self._tied(F.col("shared"), a_degree, b_degree))
        )

    def _edges_through_leaders(self, memberships: DataFrame) -> DataFrame:
        """Return edges connecting the items that match on large buckets alone."""
        fingerprint = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(salt), "bucket")) for salt in (1, 2))
        )
        items = memberships.groupBy("item", "degree").agg(
            F.count("*").alias("shared"), fingerprint.alias("buckets")
        )
        items = materialize(
            items.filter(self._tied(F.col("shared"), F.col("shared"), F.col("degree")))
        )
        leaders = materialize(
            items.groupBy("buckets", "shared")
            .agg(F.min(F.struct("degree", "item")).alias("first"))
            .selectExpr(
                "buckets",
                "shared",
                "first.item AS leader",
                "first.degree AS partner_degree",
            )
        )
        leader_memberships = memberships.join(
            leaders.selectExpr("leader AS item"), "item", "left_semi"
        )
        leader_matches = materialize(self._ties(leader_memberships, leader_memberships))

        neighbors = (
            leaders.select("leader", "shared", "partner_degree")
            .union(leader_matches.select("a", "shared", "b_degree"))
            .union(leader_matches.select("b", "shared", "a_degree"))
        )
        degree_bounds = neighbors.groupBy("leader").agg(
            F.max(self._reach(F.col("shared"), F.col("partner_degree"))).alias("reach")
        )
        member_edges = (
            items.join(leaders.join(degree_bounds, "leader"), ["buckets", "shared"])
            .filter(
                (F.col("item") != F.col("leader"))
                & (F.col("degree") * self.min_share.numerator <= F.col("reach"))
            )
            .selectExpr("item AS a", "leader AS b")
        )
        return member_edges.unionByName(leader_matches.select("a", "b"))

    def _reach(self, overlap: Column, other_degree: Column) -> Column:
        """Return the maximum degree that still matches the other item, times the numerator of ``min_share``."""
        numerator, denominator = self.min_share.as_integer_ratio()
        return overlap * (numerator + denominator) - other_degree * numerator

    def _tied(self, overlap: Column, a_degree: Column, b_degree: Column) -> Column:
        return (overlap >= self.min_shared) & (
            a_degree * self.min_share.numerator <= self._reach(overlap, b_degree)
        )


def _bitmap_words() -> dict[str, Column]:
    bit_index = f"pmod(hash(bucket), {64 * len(_BITMAP_COLUMNS)})"
    return {
        name: F.bit_or(
            F.expr(
                f"if({bit_index} div 64 = {word_index}, shiftleft(1L, {bit_index} % 64), 0L)"
            )
        )
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    }


def _alias_join_side(memberships: DataFrame, side: str) -> DataFrame:
    prefixed_columns = (
        f"{name} AS {side}_{name}" for name in ("degree", "left", *_BITMAP_COLUMNS)
    )
    return memberships.selectExpr(
        "bucket", "lane", f"item AS {side}", *prefixed_columns
    )
