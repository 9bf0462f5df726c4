"""Generate reproducible test inputs and compute their exact answers.

The catalog stores only the names of a suite's input generator and digest function and of a test's
function. A user-extensible :class:`Workloads` registry maps those names to implementations.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions import big_numbers
from perfdelta.plans.answers.golden import find_mismatched_runs, raise_on_mismatch
from perfdelta.plans.suites.lookups import get_test_specs
from perfdelta.settings import compute_partition_count
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store

MAX_OPERAND_SIZE = 32768


class Operation(NamedTuple):
    """A function under test that takes ``arity`` string operands and returns the answer as a string."""

    arity: int
    apply: Callable[..., str]


@dataclass(frozen=True)
class Workloads:
    """Registry of input generators, operations and digest functions.

    Generators ``(size, seed) -> text`` and digests ``text -> int`` build column expressions and are
    keyed by name. Operations are keyed by function name suffix. Unregistered digests use the default.
    """

    generators: Mapping[str, Callable[[Column, Column], Column]]
    operations: Mapping[str, Operation]
    digests: Mapping[str, Callable[[Column], Column]]
    default_digest: Callable[[Column], Column] = big_numbers.digest_answer


BIG_INTEGERS = Workloads(
    generators={"draw_integer": big_numbers.draw_integer},
    operations={
        "_add": Operation(2, big_numbers.add),
        "_mul": Operation(2, big_numbers.multiply),
        "_div": Operation(2, big_numbers.divide),
        "_sqrt": Operation(1, big_numbers.square_root),
    },
    digests={"digest_integer": big_numbers.digest_answer},
)


def generate_operands(
    spark: SparkSession, source: Source, workloads: Workloads = BIG_INTEGERS
) -> DataFrame:
    """Generate inputs for external runners, for every test whose suite has a registered generator.

    Inputs depend only on the test's seed and sizes, so every commit is timed on the same values.
    """
    tests = with_operands(
        get_test_specs(Catalog(spark, source)).where(_can_generate(workloads)),
        workloads,
    )
    input_values = F.array_compact(F.array("operand_a", "operand_b"))
    return tests.select(
        "test_id",
        "function_name",
        _arity().alias("n_operands"),
        input_values.alias("input_values"),
    )


def evaluate_test_answers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict: bool = False,
    workloads: Workloads = BIG_INTEGERS,
) -> DataFrame:
    """Compute each supported test's exact answer and validate its digest against the first one recorded.

    First digests are stored in ``evaluated_digests``, separately from the runners' digests. Later
    mismatches are appended to ``changed_evaluations`` and raise an error if ``strict`` is set.
    """
    store = Store(spark, source, target)
    answers = materialize(evaluate_tests(get_test_specs(store), workloads))
    digests = answers.where("supported").select("test_id", "hash_value")
    store.append("evaluated_digests", digests)
    mismatches = find_mismatched_runs(
        digests, store["evaluated_digests"].withColumnRenamed("hash_value", "golden")
    )
    store.append("changed_evaluations", mismatches)
    if strict:
        raise_on_mismatch(mismatches)
    return answers


def with_operands(tests: DataFrame, workloads: Workloads) -> DataFrame:
    """Add ``operand_a`` of size x and an independently seeded ``operand_b`` of size y.

    Operands greatly increase row size, so tests are first repartitioned based on total operand size.
    """

    def generate_operand(size_col: str) -> Column:
        seed = F.xxhash64("seed_value", "x", "y", F.lit(size_col))
        return _dispatch_by_name(
            "generate_function",
            {
                name: generate(F.col(size_col), seed)
                for name, generate in workloads.generators.items()
            },
        )

    total_limbs = (
        tests.agg(F.sum(F.col("x") + F.coalesce("y", F.lit(0)))).first()[0] or 0
    )
    repartitioned = tests.repartition(
        compute_partition_count(tests.sparkSession, total_limbs), "test_id"
    )
    return repartitioned.withColumns(
        {
            "operand_a": generate_operand("x"),
            "operand_b": F.when(F.col("y").isNotNull(), generate_operand("y")),
        }
    )


def evaluate_tests(tests: DataFrame, workloads: Workloads) -> DataFrame:
    """Return each test's operands, ``answer`` and ``hash_value``, all null if ``supported`` is false."""
    operations = dict(workloads.operations)

    @F.pandas_udf("string")
    def compute_answer(
        suffixes: pd.Series, a_operands: pd.Series, b_operands: pd.Series
    ) -> pd.Series:
        calls = zip(map(operations.get, suffixes), zip(a_operands, b_operands))
        return pd.Series(
            [apply(*operands[:arity]) for (arity, apply), operands in calls],
            dtype=object,
        )

    suffix_matches = [
        F.when(
            F.col("function_name").endswith(suffix) & (_arity() == operation.arity),
            suffix,
        )
        for suffix, operation in operations.items()
    ]
    resolved_tests = tests.drop("hash_value").withColumn(
        "ending", F.when(_can_generate(workloads), F.coalesce(*suffix_matches))
    )
    resolved_tests = resolved_tests.withColumn("supported", F.col("ending").isNotNull())
    answer = F.col("answer")
    digest = _dispatch_by_name(
        "hash_function",
        {name: digest_fn(answer) for name, digest_fn in workloads.digests.items()},
    )
    return (
        with_operands(resolved_tests.where("supported"), workloads)
        .withColumn("answer", compute_answer("ending", "operand_a", "operand_b"))
        .withColumn("hash_value", F.coalesce(digest, workloads.default_digest(answer)))
        .unionByName(resolved_tests.where("NOT supported"), allowMissingColumns=True)
        .select(
            "test_id",
            "function_name",
            "supported",
            "operand_a",
            "operand_b",
            "answer",
            "hash_value",
        )
    )


def _can_generate(workloads: Workloads) -> Column:
    sizes_in_range = (F.least("x", "y") >= 1) & (
        F.greatest("x", "y") <= MAX_OPERAND_SIZE
    )
    return F.col("generate_function").isin(*workloads.generators) & sizes_in_range


def _arity() -> Column:
    return F.when(F.col("y").isNull(), 1).otherwise(2)


def _dispatch_by_name(column: str, exprs_by_name: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == name, expr) for name, expr in exprs_by_name.items()),
        F.lit(None)
    )
