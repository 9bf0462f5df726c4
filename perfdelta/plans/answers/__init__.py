"""Jobs that verify an optimized function still returns the same results."""

from perfdelta.plans.answers.evaluation import evaluate_test_answers, generate_operands
from perfdelta.plans.answers.golden import (
    answer_breaking_commits,
    digest_mismatches,
    record_golden_digests,
)

__all__ = [
    "answer_breaking_commits",
    "digest_mismatches",
    "evaluate_test_answers",
    "generate_operands",
    "record_golden_digests",
]
