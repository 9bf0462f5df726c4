"""A keyed merge-on-read table, updated by writing only the changed rows of each numbered batch."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.operators.joins import join_null_safe
from perfdelta.sources.folders import Folder


class ChangeLog:
    """Upserts over Parquet: ``epoch=E/batch=N`` stores batch N, and reads return the latest row per key.

    The first batch of an epoch is a full snapshot, so readers scan only the latest epoch and older
    ones can be expired. Compaction starts a new epoch once the current one has ``batches_per_epoch``
    batches and has grown by 50%, which limits write amplification to a small factor.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        batches_per_epoch: int = 32,
    ):
        self.key = list(key)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._batches_per_epoch = batches_per_epoch

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max(self._newest_epoch()[1], default=-1) + 1

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Write ``df``, which must have one row per key, as a batch. Replaying a committed batch changes nothing."""
        epoch, batches = self._newest_epoch()
        if batches and batch_no <= max(batches):
            # A streaming query commits its state only after the whole batch has been evaluated.
            df.write.format("noop").mode("append").save()
            return
        if self._is_overgrown(epoch, batches):
            epoch = epoch + 1
            df = self._newest(
                self._scan().unionByName(df.withColumn("batch", F.lit(batch_no)))
            )
        # Write to a staging path first so that the batch never mixes with files from an interrupted attempt.
        staging_path = self._folder / f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        Folder(self._spark, self._folder / f"epoch={epoch}").receive(
            staging_path, f"batch={batch_no}"
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``matching``, which has a subset of the key columns."""
        df = self._scan()
        return self._newest(
            df
            if matching is None
            else join_null_safe(df, matching, matching.columns, "left_semi")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        return (
            df.withColumn("age", F.row_number().over(newest_first))
            .filter("age = 1")
            .drop("age", "batch")
        )

    def _newest_epoch(self) -> tuple[int, list[int]]:
        """Return the latest epoch that has committed batches, and their batch numbers."""
        for epoch in sorted(
            _parse_partition_values(self._folder.names("epoch=*")), reverse=True
        ):
            if batches := _parse_partition_values(
                self._folder.finished(f"epoch={epoch}/batch=*")
            ):
                return epoch, batches
        return 0, []

    def _is_overgrown(self, epoch: int, batches: Sequence[int]) -> bool:
        if len(batches) < self._batches_per_epoch:
            return False
        return self._folder.size(f"epoch={epoch}") >= 1.5 * self._folder.size(
            f"epoch={epoch}/batch={min(batches)}"
        )

    def _scan(self) -> DataFrame:
        epoch, batches = self._newest_epoch()
        reader = self._spark.read.schema(f"{self._schema}, batch bigint")
        base_path = self._folder / f"epoch={epoch}"
        if not batches:
            return reader.parquet()
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/batch={batch_no}" for batch_no in batches)
        )


def _parse_partition_values(names: list[str]) -> list[int]:
    return [int(name.partition("=")[2]) for name in names]
