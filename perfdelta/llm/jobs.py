"""Jobs that run the corpus operators on a source's ``documents`` table and return compact, auditable reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.llm import (
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    sharding,
    token_files,
    toxicity,
)
from perfdelta.llm.corpus import read_table
from perfdelta.llm.minhash import MinHash
from perfdelta.llm.sampling import in_fold
from perfdelta.llm.tokenization import Vocabulary
from perfdelta.sources.catalog import Source
from perfdelta.sources.folders import generate_shared_path

__all__ = [
    "benchmark_contamination",
    "dedup_line_windows",
    "encode_token_files",
    "language_predictions",
    "near_duplicate_groups",
    "pack_documents",
    "quality_rules",
    "secret_candidates",
    "secret_spans",
    "shard_documents",
    "toxicity_scores",
]


def quality_rules(spark: SparkSession, source: Source, fence: float = 3.0) -> DataFrame:
    """Evaluate each document against quality thresholds learned per language and source."""
    quality_df = quality.evaluate_quality(read_table(spark, source, "documents"), fence)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_signals"
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Train a toxicity model on the ``labels`` table, holding out a fifth of the ids, and score every document."""
    documents, labels = (
        read_table(spark, source, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(F.col("doc_id"), folds=5, fold=0)
    model = toxicity.ToxicityModel.from_documents(
        documents, labels.filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_word",
    )


def secret_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """List candidate secrets. Label them with a boolean ``secret`` column to create ``secret_findings``."""
    return secret_scan.list_candidates(read_table(spark, source, "documents"))


def secret_spans(
    spark: SparkSession, source: Source, recall: float = 0.98
) -> DataFrame:
    """Train a secret detector on the ``secret_findings`` table and locate the secrets in each document."""
    model = secret_scan.SecretModel.fit(
        read_table(spark, source, "secret_findings"), recall=recall
    )
    return secret_scan.summarise_findings(
        secret_scan.scan_secrets(read_table(spark, source, "documents"), model)
    )


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table, with a count and digest of matched items."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def encode_token_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to entropy-coded token files, read them back and return each document's checksum."""
    target = target or generate_shared_path(spark)
    token_files.write_token_files(
        read_table(spark, source, "documents"),
        target,
        Vocabulary.load(tokenizer),
        end_id,
    )
    tokens_df = token_files.read_token_files(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_documents(
    spark: SparkSession, source: Source, target: str | None = None, shards: int = 16
) -> DataFrame:
    """Write documents to shards whose row counts differ by at most one, and return the shard assignments."""
    documents = read_table(spark, source, "documents")
    sharded_df = sharding.write_shards(
        documents, target or generate_shared_path(spark), sharding.HashRing(shards)
    )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(
    spark: SparkSession, source: Source, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the lowest id in each group as the one to keep."""
    documents = read_table(spark, source, "documents")
    return near_duplicates.find_near_duplicates(documents, MinHash(threshold)).drop(
        "text_hash"
    )


def pack_documents(
    spark: SparkSession,
    source: Source,
    tokenizer: str | None = None,
    end_id: int = 0,
    sequence_length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Bin-pack documents into training sequences and return each chunk's position and checksum."""
    documents = read_table(spark, source, "documents")
    chunks = packing.chunk_documents(
        documents, Vocabulary.load(tokenizer), end_id, sequence_length
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length
    )


def language_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Train a language identifier on ``lang``, holding out a quarter of the ids, and classify every document."""
    documents = read_table(spark, source, "documents")
    is_held_out = in_fold(F.col("doc_id"), folds=4, fold=2)
    predictions = language.identify_languages(
        documents, language.LanguageModel.fit(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def dedup_line_windows(
    spark: SparkSession, source: Source, window_lines: int = line_dedup.WINDOW_LINES
) -> DataFrame:
    """Return every document after removing line windows that occur earlier in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, source, "documents"), window_lines)
