"""Greedy set cover for many independent problems in parallel."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.operators.groups import split_by_group_size
from perfdelta.sources.folders import materialize


def greedy_cover(coverage: DataFrame) -> DataFrame:
    """Select options from (problem, option, element) rows until every element is covered.

    Each step picks the option covering the most uncovered elements, breaking ties by the smallest option.
    Returns problem, pick_no, option and n_covered; all columns are integers.

    Elements with the same options are merged into one weighted element. A problem that then fits in
    one task is solved locally; a larger one makes one pick per distributed iteration until it fits.
    """
    uncovered = materialize(
        coverage.groupBy("problem", "element")
        .agg(F.sort_array(F.collect_set("option")).alias("options"))
        .groupBy("problem", "options")
        .agg(F.min("element").alias("element"), F.count("*").alias("weight"))
        .select("problem", "element", "weight", F.explode("options").alias("option"))
    )
    picks, num_picks = [], 0
    while True:
        split = split_by_group_size(uncovered, ["problem"])
        local_picks = split.ordinary.groupBy("problem").applyInPandas(
            _solve_cover_locally,
            "problem bigint, pick_no bigint, option bigint, n_covered bigint",
        )
        picks.append(local_picks.withColumn("pick_no", F.col("pick_no") + num_picks))
        if split.oversized is None:
            return reduce(DataFrame.unionByName, picks)
        num_picks += 1
        best_options = materialize(
            _pick_best_option(split.oversized).withColumn("pick_no", F.lit(num_picks))
        )
        picks.append(best_options)
        covered = split.oversized.join(best_options, ["problem", "option"], "left_semi")
        uncovered = materialize(
            split.oversized.join(covered, ["problem", "element"], "left_anti")
        )


def _pick_best_option(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("problem", "option")
        .agg(F.sum("weight").alias("gain"))
        .groupBy("problem")
        .agg(
            F.min_by("option", F.struct(-F.col("gain"), "option")).alias("option"),
            F.max("gain").alias("n_covered"),
        )
    )


def _solve_cover_locally(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    picks = []
    while len(rows):
        gains = rows.groupby("option")["weight"].sum()
        picks.append((key[0], len(picks) + 1, gains.idxmax(), gains.max()))
        rows = rows[
            ~np.isin(rows["element"], rows["element"][rows["option"] == gains.idxmax()])
        ]
    return pd.DataFrame(picks)
