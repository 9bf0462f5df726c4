"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ["sk", "ø", "ren", "vi", "gar", "dal", "hu", "tor", "bj", "å"],
    "south": ["la", "mi", "ço", "ne", "pa", "zi", "lu", "que", "fa", "é"],
    "east": ["ко", "ва", "ли", "ну", "ре", "ша", "ты", "до", "жи", "ю"],
}

CONFLICTING_COLUMN_NAMES = """
    text_hash words lines characters group limits kept spans start stop hash width ngram digest first count row
    position cell task rank stretches ids n_tokens file key length piece offset sequence_id score label node hub
    component component_id fingerprint buckets lang_pred a.b
""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words(seed, num_words, lang="north"):
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words=80, lang="north"):
    """Generate deterministic synthetic text with ten words per line."""
    word_list = words(seed, num_words, lang)
    return "\n".join(
        " ".join(word_list[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from strings (IDs assigned by index) or tuples (lang and source optional)."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, *("north", "web")[len(row) - 2 :]) for row in records], SCHEMA
    )


def make_edge_case_rows(long_text_words=60_000):
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, generate_text(1), "north", "web"),
        (1, generate_text(1), "north", "web"),
        (2, generate_text(1), "north", "web"),
        (3, None, "north", "web"),
        (4, "", None, None),
        (5, " \n\t\r\n ", "north", None),
        (6, "12 + 34 = 46 😀", None, "web"),
        (7, generate_text(7, long_text_words), "north", "web"),
        (8, "x" * 50_000, "north", "web"),
        (9, generate_text(9, lang="south"), "south", "web"),
        (9, generate_text(10, lang="south"), "south", "web"),
        (-(2**63), "ÉCOLE İ a\x00b", "south", "web"),
        (2**63 - 1, "Two words", "north", "web"),
        (None, generate_text(11), "north", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal column names."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def reference_components(texts_by_id, threshold_pct):
    """Map each document ID to its shingle count and the minimum ID in its connected component.

    Documents are linked by brute-force pairwise Jaccard similarity of at least ``threshold_pct`` percent.
    """
    shingles = {}
    for doc_id, text in texts_by_id.items():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles[doc_id] = {
            " ".join(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for id_a, id_b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        a, b = shingles[id_a], shingles[id_b]
        if (
            a
            and 100 * len(a) >= threshold_pct * len(b)
            and 100 * (overlap := len(a & b))
            >= threshold_pct * (len(a) + len(b) - overlap)
        ):
            min_label, max_label = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}
