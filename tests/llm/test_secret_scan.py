"""Tests for secret scanning. All keys, tokens and passwords in this file are synthetic."""

import hashlib
import random
import re
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perfdelta.llm import jobs
from perfdelta.llm.calibration import fit_platt_scaling, recall_threshold
from perfdelta.llm.char_cnn import CharCnn, encode_inputs, sigmoid
from perfdelta.llm.secret_scan import (
    BASE_RULES,
    SecretModel,
    find_candidates,
    list_candidates,
    scan_secrets,
    summarise_findings,
)
from tests.llm.support import (
    collect_multiset,
    collect_by_id,
    make_documents,
    generate_text,
    words,
)

TEXT_FRAGMENTS = [
    "ToKen",
    "toKen",
    "api_key",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "abcdef0123456789",
    "😀",
]


def reference_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def passage(number):
    """Return text containing a secret if `number` is even. A random string is a secret after "bearer" but not "checksum"."""
    random_value = "".join(random.Random(number).choices(ascii_letters + digits, k=24))
    context_words = words(number, 8)
    candidate = [
        f"bearer {random_value}",
        f"checksum {random_value}",
        f"pwd={random_value[:9]}",
        f"name: item_{number}",
    ][number % 4]
    return " ".join([*context_words[:6], candidate, *context_words[6:]])


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = list_candidates(make_documents(spark, map(passage, range(4000))))
    return SecretModel.fit(candidates_df.withColumn("secret", F.col("doc_id") % 2 == 0))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    (candidates,) = find_candidates(pa.array([text]))
    assert [
        candidate[:3] for candidate in candidates if candidate.kind in BASE_RULES
    ] == reference_base_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in CharCnn.untrained(rng).weights.items()
    }
    network = CharCnn(
        {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    inputs = encode_inputs([("key = ", "abc123", " é"), ("", "Zz" * 20, "")])[0]
    labels = np.array([1, 0])

    def compute_loss(name, delta):
        logits = CharCnn(
            network.weights | {name: network.weights[name] + delta}
        ).logits(inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(inputs, labels).items():
        direction = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, direction) - compute_loss(name, -direction)
        ) / 2 == pytest.approx((gradient * direction).sum(), 1e-3)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    assert fit_platt_scaling(
        logits, rng.random(20_000) < sigmoid(logits / 2 - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)


def test_threshold_meets_target_recall_at_confidence_level():
    rng = np.random.default_rng(0)
    recalls = 1 - np.array(
        [recall_threshold(rng.random(500), 0.95, 0.9) for _ in range(1000)]
    )
    assert 0.88 <= (recalls >= 0.95).mean() <= 0.96
    assert (
        recall_threshold(rng.random(10), 0.95, 0.9)
        == recall_threshold(np.zeros(0), 0.95, 0.9)
        == 0
    )


def test_detects_unseen_secrets_from_value_and_context(spark, model):
    scanned_df = scan_secrets(
        make_documents(
            spark, [(number, passage(number)) for number in range(5000, 5800)]
        ),
        model,
    )
    confusion_matrix = collect_multiset(
        scanned_df.selectExpr("doc_id % 2 = 0", "size(findings) > 0")
    )
    assert confusion_matrix[True, True] >= 392 and confusion_matrix[False, True] <= 4


def test_summary_matches_expected_values(spark, model):
    text = f'😀 Token = "{"ab" * 16}" AKIA{"Z" * 12} secret: short bearer Xq7LmP0sTz4Rb9WcK2vNy8Hd ren'
    summary = summarise_findings(
        scan_secrets(make_documents(spark, [text]), model)
    ).first()
    base_spans = "assign:2:43,hex:11:43,access:45:61"
    assert summary == (
        0,
        1,
        1,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},token:83:107",
    )


def test_detects_long_secret_at_end_of_long_text(spark, model):
    filler = generate_text(0, 50_000)
    (finding,) = collect_by_id(
        scan_secrets(make_documents(spark, [f"{filler} {'0f' * 5000}"]), model)
    )[0].findings
    assert finding[:3] == ("hex", len(filler) + 1, len(filler) + 10_001)


def test_handles_edge_case_rows(odd_documents, model):
    summary_df = summarise_findings(scan_secrets(odd_documents, model))
    assert collect_multiset(summary_df.drop("doc_id")) == {
        (0, 0, 0, hashlib.sha256().hexdigest(), ""): 15
    }


def test_reports_all_candidates_when_no_labels_are_usable(spark, no_documents):
    rows = [("value", None, None, None, True), (None, None, "abcdef", None, None)]
    findings_df = spark.createDataFrame(
        rows, "kind string, before string, value string, after string, secret boolean"
    )
    summary_df = jobs.secret_spans(
        spark,
        {
            "documents": make_documents(spark, ["x=abcdef"]),
            "secret_findings": findings_df,
        },
    )
    assert summary_df.first().spans == "value:1:8"
    assert (
        jobs.secret_spans(
            spark, {"documents": no_documents, "secret_findings": findings_df.limit(0)}
        ).count()
        == 0
    )
