"""Credential detection in text.

High-recall regex rules generate *candidates*, and a character-level CNN assigns each a calibrated probability
from its value and context. Matches of the three base rules are always reported as findings. Other candidates
are reported if they meet the threshold for their kind, which is tuned to keep false negatives low.
"""

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.llm.batches import split_ranges_by_size, map_text_batches
from perfdelta.llm.calibration import fit_platt_scaling, recall_threshold
from perfdelta.llm.char_cnn import (
    AFTER,
    BEFORE,
    WITHIN,
    CharCnn,
    encode_inputs,
    sigmoid,
)

CANDIDATES_SCHEMA = "candidates array<struct<kind:string, start:int, end:int, before:string, value:string, after:string>>"
FINDINGS_SCHEMA = (
    "findings array<struct<kind:string, start:int, end:int, probability:double>>"
)

MAX_TRAINING_VALUE = 512

_CHARS_PER_BATCH = 1 << 18
_PLAIN_WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)(?:[./-]++|\Z))++")


class Rule(NamedTuple):
    """A regex whose only capture group is the candidate secret, and a predicate that this value must satisfy."""

    pattern: str
    accepts: Callable[[str], bool] = bool


# Credential patterns, written to behave identically in RE2 and Python's re.
BASE_RULES = {
    "assign": Rule(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
    ),
    "access": Rule(r"(AKIA[A-Z0-9]{12,})"),
    "hex": Rule(r"([0-9a-f]{32,})"),
}
OPEN_RULES = {
    "value": Rule(
        r"""[:=]\x20?["']?([A-Za-z0-9!#$%*+?^_~][A-Za-z0-9!#$%*+./?^_~-]{4,}[A-Za-z0-9!#$%*+/?^_~-]=*)"""
    ),
    "token": Rule(
        r"([A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*)",
        lambda value: not _PLAIN_WORDS.fullmatch(value),
    ),
}


class Candidate(NamedTuple):
    """A full match spanning code points ``[start, end)``, with its captured ``value`` and that value's context."""

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    network: CharCnn
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 20_000,
        recall: float = 0.98,
        confidence: float = 0.95,
    ) -> "SecretModel":
        """Train on at most ``max_examples`` rows of :func:`list_candidates`, labelled with a boolean ``secret``.

        A quarter of the rows, split by value hash, is held out for calibration and to set each kind's threshold:
        0.5, or lower if needed to reach ``recall``. Rows are deduplicated, and those with a null label, a null
        value or a value longer than 512 characters are dropped.
        """
        before, after = (F.coalesce(name, F.lit("")) for name in ("before", "after"))
        valid_df = labelled_df.filter(
            F.col("secret").isNotNull() & (F.length("value") <= MAX_TRAINING_VALUE)
        ).select(
            F.right(before, F.lit(BEFORE)).alias("before"),
            "value",
            F.left(after, F.lit(AFTER)).alias("after"),
            "kind",
            F.col("secret").cast("boolean"),
        )
        sample = (
            valid_df.distinct()
            .orderBy(F.xxhash64(*valid_df.columns))
            .limit(max_examples)
            .collect()
        )
        examples = [row[:3] for row in sample]
        labels = np.array([row.secret for row in sample], bool)
        held_out = np.array(
            [zlib.crc32(row.value.encode()) % 4 == 0 for row in sample], bool
        )

        inputs, example_indices = encode_inputs(list(compress(examples, ~held_out)))
        model = cls(
            CharCnn.fit(inputs, labels[~held_out][example_indices]), (1.0, 0.0), {}
        )
        held_out_logits = model._logits(list(compress(examples, held_out)))
        model = replace(
            model, calibration=fit_platt_scaling(held_out_logits, labels[held_out])
        )
        thresholds = {}
        for kind in OPEN_RULES:
            secrets = [
                row[:3]
                for row in compress(sample, held_out)
                if row.secret and row.kind == kind
            ]
            thresholds[kind] = min(
                recall_threshold(model.probabilities(secrets), recall, confidence), 0.5
            )
        return replace(model, thresholds=thresholds)

    def probabilities(self, examples: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that each (before, value, after) example is a secret.

        A long value gets the maximum score over its chunks.
        """
        slope, intercept = self.calibration
        return sigmoid(slope * self._logits(examples) + intercept)

    def _logits(self, examples: Sequence[tuple[str, str, str]]) -> np.ndarray:
        logits = np.full(len(examples), -np.inf)
        sizes = np.array([len(value) + WITHIN for _, value, _ in examples], np.int64)
        for start, stop in split_ranges_by_size(sizes, _CHARS_PER_BATCH):
            inputs, example_indices = encode_inputs(examples[start:stop])
            np.maximum.at(logits, start + example_indices, self.network.logits(inputs))
        return logits


def scan_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every input row, including duplicates.

    Findings are sorted by start offset, then by rule order. Only base findings may overlap each other.
    Thresholds are inclusive. Null text is treated as empty and has no findings. Texts and candidates are never
    truncated, other columns are ignored, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> tuple[list]:
        candidates_by_text = find_candidates(texts)
        probabilities = iter(
            model.probabilities(
                [c[3:] for candidates in candidates_by_text for c in candidates]
            ).tolist()
        )
        scored = [
            [(*c[:3], next(probabilities)) for c in candidates]
            for candidates in candidates_by_text
        ]
        return (
            [
                [c for c in candidates if c[-1] >= model.thresholds.get(c[0], 0)]
                for candidates in scored
            ],
        )

    return map_text_batches(
        documents.select("doc_id", "text"), scan_batch, FINDINGS_SCHEMA
    )


def summarise_findings(findings_df: DataFrame) -> DataFrame:
    """Return each row's count per base kind, a SHA-256 of its base spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def list_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate, with ``doc_id`` and the :class:`Candidate` fields, for manual labelling."""
    candidates_df = map_text_batches(
        documents.select("doc_id", "text"),
        lambda texts: (find_candidates(texts),),
        CANDIDATES_SCHEMA,
    )
    return candidates_df.select("doc_id", F.inline("candidates"))


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates, sorted by start offset.

    Matches of ``OPEN_RULES`` that overlap an earlier rule's match are dropped.
    """
    candidates_by_text: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for kind, rule in (BASE_RULES | OPEN_RULES).items():
        # Prefilter with RE2, which rejects most texts much faster than Python's re can search them.
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            matches = _find_rule_matches(kind, rule, texts[i].as_py())
            new_candidates = (
                matches
                if kind in BASE_RULES
                else _drop_overlapping(matches, candidates_by_text[i])
            )
            candidates_by_text[i] = sorted(
                candidates_by_text[i] + new_candidates,
                key=lambda candidate: candidate.start,
            )
    return candidates_by_text


def _find_rule_matches(kind: str, rule: Rule, text: str) -> list[Candidate]:
    def to_candidate(match: re.Match) -> Candidate:
        start, end = match.span(1)
        return Candidate(
            kind,
            *match.span(),
            text[max(start - BEFORE, 0) : start],
            match[1],
            text[end : end + AFTER],
        )

    return [
        to_candidate(match)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.accepts(match[1])
    ]


def _drop_overlapping(
    candidates: list[Candidate], existing: list[Candidate]
) -> list[Candidate]:
    starts = [other.start for other in existing]
    max_ends = list(accumulate((other.end for other in existing), max, initial=0))
    return [
        candidate
        for candidate in candidates
        if max_ends[bisect_left(starts, candidate.end)] <= candidate.start
    ]
