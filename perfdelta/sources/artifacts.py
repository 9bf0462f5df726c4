"""Build artifact storage: one file per build, sharded into subfolders for parallel processing."""

import hashlib
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.settings import compute_partition_count
from perfdelta.sources.files import open_folder, write_files
from perfdelta.sources.folders import Folder

SHARD_DIGITS = 2

_BLOCK_BYTES = 1 << 18


def artifact_name(key: Column) -> Column:
    """Hash ``key`` into a file name that is valid on any file system."""
    return F.sha2(key, 256)


def artifact_digest(content: Column) -> Column:
    """Return an artifact's SHA-512 digest as lowercase hex, or null if ``content`` is null."""
    return F.sha2(content, 512)


def write_artifacts(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to a file called ``name``. Rows with the same name must be exact duplicates."""
    path = F.concat_ws("/", F.substring("name", 1, SHARD_DIGITS), "name")
    write_files(files.withColumn("path", path), folder)


def compute_artifact_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, n_bytes and executable_hash of every file in an artifact folder.

    Shards are listed on the executors, and only names are shuffled to balance the reads. Files are read in blocks.
    """
    uri = Folder(spark, folder).uri

    def list_shard_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            selector = fs.FileSelector(
                posixpath.join(root, f"{shard:0{SHARD_DIGITS}x}"), allow_not_found=True
            )
            names = [
                entry.base_name
                for entry in filesystem.get_file_info(selector)
                if entry.is_file
            ]
            yield pa.record_batch({"name": pa.array(names, pa.string())})

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _hash_file(filesystem, root, name)
                    for name in batch["name"].to_pylist()
                ]
            )

    names = (
        spark.range(16**SHARD_DIGITS)
        .mapInArrow(list_shard_files, "name string")
        .filter("name NOT LIKE '.%'")
    )
    repartitioned = names.repartition(compute_partition_count(spark), "name")
    return repartitioned.mapInArrow(
        hash_files, "name string, n_bytes bigint, executable_hash string"
    )


def _hash_file(filesystem: fs.FileSystem, root: str, name: str) -> dict:
    digest, size = hashlib.sha512(), 0
    with filesystem.open_input_stream(
        posixpath.join(root, name[:SHARD_DIGITS], name), compression=None
    ) as file:
        while block := file.read(_BLOCK_BYTES):
            digest.update(block)
            size += len(block)
    return {"name": name, "n_bytes": size, "executable_hash": digest.hexdigest()}
