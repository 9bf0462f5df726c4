"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the source table directory. Every stage
except the last preserves its input columns. Order matters: language filtering runs first so that a rejected
document cannot count as the first occurrence of a passage, and line deduplication runs before near-duplicate
detection so that repeated passages do not make unrelated documents look similar.

All stages process texts without truncation, accept extra columns with any name, break ties by lowest id,
and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.llm import (
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
)
from perfdelta.llm.corpus import replace_columns, read_table
from perfdelta.llm.tokenization import Vocabulary
from perfdelta.sources.folders import materialize_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents that clearly match no known language.

    Null texts and texts with no letters are also dropped. A null ``lang`` does not exclude a document, but
    if ``lang`` is null everywhere, no language is learned and all documents are dropped.
    """
    return language.filter_by_language(docs, language.LanguageModel.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and recompute ``n_chars`` if present.

    Documents that lose all their words are dropped. Null texts stay null, and duplicate rows get the same result.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.select(
        *replace_columns(deduped_df, n_chars=F.length("text").cast("long"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at 80% five-word shingle similarity, keeping the lowest id in each group.

    Duplicate rows are reduced to one. Texts with no words and rows with a null id never match other documents.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the ``benchmark`` table. Null texts are kept."""
    findings = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, findings)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token ``ids`` and assign each chunk a position in a 2,048-token sequence.

    Null texts are treated as empty. Use ``packing.assemble_sequences`` to concatenate the chunks.
    """
    chunks = packing.chunk_documents(docs, Vocabulary.load(), end_id=0)
    return packing.pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
