"""Shared infrastructure for streaming jobs: the file source, checkpoint recovery and table replay.

No job sets a watermark, because runners can be offline for weeks and their late data must still count.
State stays small because it holds only a few aggregates per key, never raw samples or files.

Each micro-batch writes only the changed keys without reading stored data, so its cost is independent of
table size. Catalog joins happen at read time, so a row that arrives before its commit, system or test
is included as soon as the referenced record exists.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perfdelta.functions.numbers import floor_div
from perfdelta.sources.changelog import ChangeLog
from perfdelta.sources.folders import Folder, materialize
from perfdelta.sources.schemas import TABLES
from perfdelta.sources.store import Store

LONGEST_RUN = 10_000
"""Maximum number of consecutive rows per replay chunk. Chunking mimics runners sending data in bursts."""

BATCH_BYTES = 16 << 30
"""Maximum input size per micro-batch. A larger backlog of files is split across several micro-batches."""


class HistoryRewrittenError(RuntimeError):
    """Raised when rows that a stream has already processed are missing from its input table."""


def read_parquet_stream(
    spark: SparkSession, table_name: str, path: str, **options: object
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the table's declared schema."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": BATCH_BYTES,
        **options,
    }
    return (
        spark.readStream.schema(TABLES[table_name].ddl).options(**options).parquet(path)
    )


class LiveTable(ABC):
    """Base class for a table that is maintained by a streaming query and readable after every micro-batch.

    The checkpoint and data are stored under the store's target, so a new instance with the same target
    resumes where the last one stopped. Applying a batch is idempotent, so Spark can retry it after a failure.
    """

    name: str
    input_table: str
    input_columns: Sequence[str]

    def __init__(self, store: Store):
        self.store = store
        self.folder = Folder(store.spark, store.target / f"streams/{self.name}")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation. Each output micro-batch contains only changed rows."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch produced by :meth:`updates`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start a streaming query over ``input_table`` rows. With no trigger, it stops once it has caught up."""
        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", self.folder / "checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, inbox: str | None = None) -> DataFrame:
        """Process new files in ``inbox``, or replay the input table if it is omitted, and return the result."""
        if inbox is None:
            self.replay()
        else:
            self._drain(inbox)
        return self.read()

    def replay(self, num_deliveries: int = 3) -> None:
        """Backfill from the stored ``input_table``, skipping rows processed by earlier replays.

        Rows are split round-robin, in chunks, across deliveries regardless of event time. The query stops after
        each delivery and restarts from its checkpoint for the next. An interrupted replay resumes the same way.
        """
        input_df = self.store[self.input_table].select(*self.input_columns)
        self._deliver_waiting()
        if "inbox" in self.folder:
            self._drain(self.folder / "inbox")
            input_df = self._undelivered(input_df)
        self._deal_out(input_df, num_deliveries)
        self._deliver_waiting()

    def change_log(
        self, name: str, schema: str, key_columns: Sequence[str]
    ) -> ChangeLog:
        return ChangeLog(self.store.spark, self.folder / name, schema, key_columns)

    def _undelivered(self, df: DataFrame) -> DataFrame:
        delivered_df = self.store.spark.read.schema(df.schema).parquet(
            self.folder / "inbox", recursiveFileLookup=True
        )
        pending_df = materialize(df.exceptAll(delivered_df))
        if num_deleted := delivered_df.count() + pending_df.count() - df.count():
            raise HistoryRewrittenError(
                f"{self.input_table} has lost {num_deleted} rows since the last replay; use a new target"
            )
        return pending_df

    def _deal_out(self, df: DataFrame, num_deliveries: int) -> None:
        if num_rows := df.count():
            chunk_size = min(num_rows // (100 * num_deliveries) + 1, LONGEST_RUN)
            delivery_id = F.pmod(
                floor_div(F.monotonically_increasing_id(), chunk_size),
                F.lit(num_deliveries),
            )
            staging_path = self.folder / f"dealt-{uuid.uuid4().hex}"
            df.withColumn("delivery", delivery_id).write.parquet(
                staging_path, partitionBy="delivery"
            )
            self.folder.receive(staging_path, self.folder.unused("outbox"))

    def _deliver_waiting(self) -> None:
        inbox = Folder(self.store.spark, self.folder / "inbox")
        for name in self.folder.names("outbox-*"):
            outbox = Folder(self.store.spark, self.folder / name)
            for delivery in outbox.names("delivery=*"):
                inbox.receive(outbox / delivery, inbox.unused("delivery"))
                self._drain(inbox.path)

    def _drain(self, inbox: str) -> None:
        self.start(
            read_parquet_stream(self.store.spark, self.input_table, inbox)
        ).awaitTermination()


class AggregatedTable(LiveTable):
    """A live table backed by running aggregates, which are upserted into the ``totals`` change log."""

    totals_schema: str
    totals_key: Sequence[str]

    def __init__(self, store: Store):
        super().__init__(store)
        self.totals = self.change_log("totals", self.totals_schema, self.totals_key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_id, batch_df)
