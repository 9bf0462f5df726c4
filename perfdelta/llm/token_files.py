"""Entropy-coded files of token ids.

A token folder contains two Parquet tables, so Spark's commit protocol protects it against executor loss:

``frequencies``
    The frequency table shared by all blocks, computed over the whole corpus.
``frames``
    Batches of whole documents in ascending ``doc_id`` order. Each frame stores its ``start`` offset in the
    token stream, its documents' ids and lengths, and their tokens as independent :mod:`~perfdelta.llm.rans`
    blocks, each with a checkpoint and a CRC-32.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from perfdelta.llm import rans
from perfdelta.llm.batches import (
    to_binary_array,
    slice_batches_by_size,
    flatten_bytes,
    sizes_to_offsets,
)
from perfdelta.llm.ranges import with_range_index
from perfdelta.llm.tokenization import Vocabulary, tokenize
from perfdelta.settings import compute_partition_count
from perfdelta.sources.folders import Folder, materialize_table

FRAME_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "checkpoints": pa.binary(),
        "words": pa.binary(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
FREQUENCIES_SCHEMA = "token_id long, frequency long"

FRAME_TOKENS = 1 << 20
FILE_TOKENS = 1 << 27

_SAMPLES_PER_FILE = 32


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    tokens_per_file: int = FILE_TOKENS,
) -> None:
    """Tokenize each row, append ``eos_id``, and write the token ids to a new token folder.

    Null text is treated as empty. Every row is written, including duplicates. Null ids sort first, and rows
    with the same id are ordered by their tokens. A long document extends its frame rather than being split.
    Other columns are ignored, and empty input produces a folder with no frames.
    """
    spark = documents.sparkSession
    folder = Folder(documents.sparkSession, path)
    vocab_size = max(vocabulary.size, eos_id + 1)
    id_dtype = np.dtype(np.min_scalar_type(vocab_size - 1)).newbyteorder("<")
    tokens_df = materialize_table(
        tokenize(documents, vocabulary, eos_id, id_dtype), compression="zstd"
    )
    counts = _count_ids(tokens_df, id_dtype, vocab_size)
    frequencies = rans.scale_counts(counts)
    sorted_df, file_offsets = _partition_by_id_range(
        tokens_df,
        max(compute_partition_count(spark), math.ceil(counts.sum() / tokens_per_file)),
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for frame in slice_batches_by_size(
            batches, "ids", FRAME_TOKENS * id_dtype.itemsize
        ):
            ids = flatten_bytes(frame["ids"])[0].view(id_dtype)
            blocks = rans.encode(ids, frequencies)
            values = (
                file_offsets[frame["file"][0].as_py()] + tokens_written,
                *pc.min_max(frame["doc_id"]).as_py().values(),
                frame["doc_id"].to_pylist(),
                frame["n_tokens"].to_numpy(),
                blocks.checkpoints.tobytes(),
                blocks.words.tobytes(),
            )
            yield pa.record_batch([[value] for value in values], FRAME_SCHEMA)
            tokens_written += len(ids)

    frames_df = sorted_df.mapInArrow(encode_partition, from_arrow_schema(FRAME_SCHEMA))
    frames_df.write.parquet(folder / "frames", compression="none")
    # Write the frequency table last so that its presence marks the folder as complete.
    used_ids = np.flatnonzero(frequencies)
    frequencies_df = spark.createDataFrame(
        pa.table({"token_id": used_ids, "frequency": frequencies[used_ids]}),
        FREQUENCIES_SCHEMA,
    )
    frequencies_df.coalesce(1).write.parquet(folder / "frequencies")


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a token folder to ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian).

    If ``doc_id_range`` is given, only documents in that inclusive range are returned, and only their blocks
    are decoded. A corrupt block fails the job with :class:`~perfdelta.llm.rans.CorruptBlockError`.
    """
    folder = Folder(spark, path)
    table = (
        spark.read.schema(FREQUENCIES_SCHEMA).parquet(folder / "frequencies").toArrow()
    )
    frequencies = np.bincount(
        table["token_id"].to_numpy(), table["frequency"].to_numpy()
    ).astype(np.int64)
    frames_df = spark.read.schema(from_arrow_schema(FRAME_SCHEMA)).parquet(
        folder / "frames"
    )
    if doc_id_range:
        frames_df = frames_df.where(
            (F.col("max_doc_id") >= doc_id_range[0])
            & (F.col("min_doc_id") <= doc_id_range[1])
        )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "words"):
            for frame in batch.to_pylist():
                yield from _decode_frame(frame, frequencies, doc_id_range)

    return frames_df.mapInArrow(decode_partition, from_arrow_schema(DOCUMENT_SCHEMA))


def _count_ids(tokens_df: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. The per-partition and final aggregates each have one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches_by_size(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _partition_by_id_range(
    tokens_df: DataFrame, n_files: int
) -> tuple[DataFrame, np.ndarray]:
    """Range-partition and sort by ``doc_id``, returning the result and each partition's starting token offset.

    Range bounds and sizes are computed from the narrow columns alone, so the tokens are shuffled only once.
    A few ids are sampled per file, and the sample affects only the file boundaries.
    """
    keyed_df = tokens_df.withColumn(
        "key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-(2.0**64)))
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(tokens_df.count(), 1)))
        < _SAMPLES_PER_FILE * n_files
    )
    sampled_keys = np.sort(
        keyed_df.where(is_sampled).select("key").distinct().toArrow()["key"].to_numpy()
    )
    bounds = [
        keys[0] for keys in np.array_split(sampled_keys, n_files)[1:] if len(keys)
    ]
    bucketed_df = with_range_index(keyed_df, "key", bounds, "file").drop("key")
    sizes = np.zeros(len(bounds) + 1, np.int64)
    for file_index, n_tokens in bucketed_df.groupBy("file").sum("n_tokens").collect():
        sizes[file_index] = n_tokens
    return bucketed_df.repartitionById(len(sizes), "file").sortWithinPartitions(
        "doc_id", "ids"
    ), sizes_to_offsets(sizes)


def _decode_frame(
    frame: dict, frequencies: np.ndarray, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    selected_indices = [
        i
        for i, doc_id in enumerate(frame["doc_ids"])
        if doc_id_range is None
        or (doc_id is not None and doc_id_range[0] <= doc_id <= doc_id_range[1])
    ]
    if not selected_indices:
        return
    start = selected_indices[0]
    stop = selected_indices[-1] + 1
    offsets = sizes_to_offsets(np.array(frame["lengths"]))[start : stop + 1]
    first_block, offset_in_block = divmod(offsets[0], rans.BLOCK_SYMBOLS)
    last_block = (offsets[-1] - 1) // rans.BLOCK_SYMBOLS
    checkpoints = np.frombuffer(frame["checkpoints"], rans.CHECKPOINT)[
        first_block : last_block + 1
    ]
    ids = rans.decode(
        rans.EncodedBlocks(checkpoints, np.frombuffer(frame["words"], rans.WORD)),
        frequencies,
    )
    lengths = np.diff(offsets)
    ids_by_document = to_binary_array(ids[offset_in_block:], lengths)
    columns = [
        frame["doc_ids"][start:stop],
        frame["start"] + offsets[:-1],
        lengths,
        ids_by_document,
    ]
    yield pa.record_batch(columns, DOCUMENT_SCHEMA)
