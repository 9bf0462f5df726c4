"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Spark counts the chunks of each length, :mod:`~perfdelta.llm.packing_plan` plans the sequences from that
histogram, and each chunk is assigned a slot by its rank. Ranks come from a range-partitioned sort, so a
skewed length, such as one shared by a third of all chunks, is spread over many tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div
from perfdelta.llm.batches import sizes_to_offsets
from perfdelta.llm.packing_plan import PackingPlan, plan_sequences
from perfdelta.llm.tokenization import ID_TYPE, Vocabulary, tokenize
from perfdelta.operators.joins import broadcast_if_small
from perfdelta.operators.numbering import number_rows
from perfdelta.sources.folders import materialize_table

SEQUENCE_LENGTH = 2048


class _PlacementRun(NamedTuple):
    """Slots for one chunk length in consecutive sequences with the same layout: ``copies`` adjacent slots in each."""

    length: int
    first_sequence: int
    sequences: int
    first_offset: int
    copies: int


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize every row and split only those longer than a sequence into full chunks and a remainder.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and the binary ``ids``. A
    null or empty text produces one chunk containing ``end_id``. Duplicate rows and rows with a null id are
    chunked like any other. Other columns are ignored, and empty input gives empty output.
    """
    last_start = F.col("n_tokens") - 1
    starts = F.posexplode(
        F.sequence(F.lit(0), last_start, F.lit(sequence_length))
    ).alias("piece", "start")
    ids = F.substring(
        "ids",
        (F.col("start") * ID_TYPE.itemsize + 1).cast("int"),
        sequence_length * ID_TYPE.itemsize,
    )
    length = F.least(F.col("n_tokens") - F.col("start"), F.lit(sequence_length))
    chunks = tokenize(documents, vocabulary, end_id).select("*", starts)
    return chunks.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_chunks(chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``, both zero-based and without gaps.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` between 1 and the sequence length. Chunks of
    equal length are assigned slots in order of ``doc_id`` and ``piece``. Other columns, such as the token
    ids, are materialized once and never sorted.
    """
    spark = chunks.sparkSession
    keyed = chunks.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    keyed = keyed.withColumns(
        {"tiebreak": F.xxhash64("row"), "key": F.monotonically_increasing_id()}
    )
    chunks = materialize_table(keyed, compression="zstd")
    histogram = np.zeros(sequence_length + 1, np.int64)
    length = F.when(
        F.col("length").between(1, sequence_length), F.col("length")
    ).otherwise(0)
    for value, count in chunks.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length from 1 to {sequence_length}"
        )

    ranked = number_rows(
        chunks.drop("row"),
        ["length", "doc_id", "piece", "tiebreak", "key"],
        "rank",
        after=-1,
    )
    slot_index = F.col("rank") - F.col("first_rank")
    placements = (
        ranked.join(_build_placement_runs(spark, plan_sequences(histogram)), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("sequences") * F.col("copies")))
        .select(
            "key",
            (F.col("first_sequence") + floor_div(slot_index, F.col("copies"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_index % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        chunks.join(placements.hint("shuffle_hash"), "key")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences with ``sequence_id``, binary ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the chunk boundaries where a trainer resets positions and attention. No padding is added.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_placement_runs(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return the plan's placement runs by ascending length, each with the rank of its first chunk."""
    runs, first_sequence = [], 0
    for layout, n_sequences in plan:
        offset = 0
        for length, copies in layout.items():
            runs.append(
                _PlacementRun(length, first_sequence, n_sequences, offset, copies)
            )
            offset += length * copies
        first_sequence += n_sequences
    columns = dict(
        zip(
            _PlacementRun._fields,
            np.array(sorted(runs), np.int64).reshape(-1, len(_PlacementRun._fields)).T,
        )
    )
    columns["first_rank"] = sizes_to_offsets(columns["sequences"] * columns["copies"])[
        :-1
    ]
    return broadcast_if_small(spark.createDataFrame(pa.table(columns)), len(runs))
