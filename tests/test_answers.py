import dataclasses
import math
import re
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perfdelta.functions import big_numbers
from perfdelta.plans import answers
from perfdelta.plans.answers.evaluation import BIG_INTEGERS, Operation, Workloads
from perfdelta.plans.answers.golden import DigestMismatchError
from perfdelta.sources.catalog import Catalog
from tests.support import (
    make_suite_tables,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_catalog,
)


def whole(text: str) -> int:
    """Parse a numeric string of any length as an integer, ignoring the decimal point."""
    return int(Decimal(text.replace(".", "")))


@settings(derandomize=True, database=None)
@given(st.integers(1, 10**90), st.integers(1, 10**90))
@example(10**80 - 1, 10**90)
@example(1, 2)
def test_quotients_and_roots_are_truncated_to_sixteen_decimal_places(a, b):
    quotient = big_numbers.divide(str(a), str(b))
    root = big_numbers.square_root(str(a))
    assert (whole(quotient), whole(root)) == (a * 10**16 // b, math.isqrt(a * 10**32))
    assert all(re.fullmatch(r"(0|[1-9]\d*)\.\d{16}", text) for text in (quotient, root))


def test_operands_are_correctly_sized_deterministic_and_independent(spark, sample):
    test_sizes = run_sql(
        sample,
        "SELECT t.id, x, y FROM tests t JOIN bench_functions f ON f.id = function_id "
        "JOIN benchmarks s ON s.id = benchmark_id WHERE generate_function = 'draw_integer' ORDER BY t.id",
    )
    columns = ("test_id", "n_operands", "input_values")
    first_run, second_run = (
        collect_sorted_values(answers.generate_operands(spark, sample), *columns)
        for _ in range(2)
    )
    assert first_run == second_run
    long_operands = []
    for test, (test_id, count, operands) in zip(test_sizes, first_run, strict=True):
        assert (test_id, count) == (test["id"], len(operands))
        assert [math.ceil(len(text) / 4) for text in operands] == [
            size for size in (test["x"], test["y"]) if size
        ]
        assert all(re.fullmatch(r"[1-9]\d*", text) for text in operands)
        long_operands += [text for text in operands if len(text) > 12]
    assert len(set(long_operands)) == len(long_operands)
    digit_counts = Counter("".join(long_operands))
    assert max(digit_counts.values()) < 1.02 * min(digit_counts.values())


def test_answers_match_python_integer_arithmetic(spark, sample):
    reference_ops = {
        "add": lambda a, b: a + b,
        "mul": lambda a, b: a * b,
        "div": lambda a, b: a * 10**16 // b,
        "sqrt": lambda a: math.isqrt(a * 10**32),
    }
    inputs = dict(
        collect_sorted_values(
            answers.generate_operands(spark, sample), "test_id", "input_values"
        )
    )
    evaluated_rows = collect_rows(
        answers.evaluate_test_answers(spark, sample).filter("supported")
    )
    for row in evaluated_rows:
        operands = [text for text in (row["operand_a"], row["operand_b"]) if text]
        assert operands == inputs[row["test_id"]]
        assert whole(row["answer"]) == reference_ops[
            row["function_name"].rpartition("_")[2]
        ](*map(whole, operands))
    assert len(evaluated_rows) > 1000
    assert len({row["hash_value"] for row in evaluated_rows}) == len(
        {row["answer"] for row in evaluated_rows}
    )


def test_unsupported_tests_are_returned_with_null_values(spark, odd):
    evaluated_df = answers.evaluate_test_answers(spark, odd)
    assert collect_sorted_values(evaluated_df.filter("supported"), "test_id") == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
    ]
    unsupported = collect_sorted_values(
        evaluated_df.filter("NOT supported"),
        "test_id",
        "operand_a",
        "answer",
        "hash_value",
    )
    assert unsupported == [(test_id, None, None, None) for test_id in (5, 10, 11, 13)]


def test_changed_answer_is_reported_and_original_digest_is_preserved(
    spark, tmp_path, target
):
    source = write_catalog(tmp_path, **make_suite_tables(2))
    original_digests = collect_sorted_values(
        answers.evaluate_test_answers(spark, source, target), "test_id", "hash_value"
    )
    answers.evaluate_test_answers(spark, source, target, strict=True)

    faulty_workloads = dataclasses.replace(
        BIG_INTEGERS, operations={"_sqrt": Operation(1, str)}
    )
    with pytest.raises(DigestMismatchError, match="test 1 "):
        answers.evaluate_test_answers(
            spark, source, target, strict=True, workloads=faulty_workloads
        )
    assert (
        collect_sorted_values(
            Catalog(spark, target)["evaluated_digests"], "test_id", "hash_value"
        )
        == original_digests
    )
    assert (
        collect_sorted_values(
            Catalog(spark, target)["changed_evaluations"], "test_id", "expected"
        )
        == original_digests
    )


def test_workloads_are_resolved_by_stored_name(spark, odd):
    text_workloads = Workloads(
        generators={
            "draw_text": lambda size, seed: F.repeat(F.lit("ab"), size.cast("int"))
        },
        operations={"_mul": Operation(2, "{}*{}".format)},
        digests={"digest_other": F.length},
    )
    evaluated_df = answers.evaluate_test_answers(
        spark, odd, workloads=text_workloads
    ).filter("supported")
    assert collect_sorted_values(evaluated_df, "test_id", "answer", "hash_value") == [
        (13, "ab*ab", 5)
    ]


def test_golden_digests_are_persisted_and_unchanged_on_rerun(spark, odd, target):
    golden_digests = collect_sorted_values(
        answers.record_golden_digests(spark, odd, target), "test_id", "hash_value"
    )
    assert "recorded" not in collect_sorted_values(
        answers.record_golden_digests(spark, odd, target), "origin"
    )
    assert (
        collect_sorted_values(Catalog(spark, target)["tests"], "id", "hash_value")
        == golden_digests
    )


def test_strict_mode_raises_with_test_id_on_digest_mismatch(spark, odd):
    with pytest.raises(DigestMismatchError, match="test 1 "):
        answers.digest_mismatches(spark, odd, strict=True)
