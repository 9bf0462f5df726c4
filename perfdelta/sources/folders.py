"""Hadoop file system helpers and shared storage for intermediate data."""

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="perfdelta-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def generate_shared_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared root, for jobs with no output folder."""
    return f"{get_shared_root(spark).rstrip('/')}/perfdelta-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so that the result is reused and survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Iterative algorithms must use this instead of :func:`materialize`.

    A checkpoint inherits its plan's size estimate, which every self-join squares. After a few dozen
    iterations, multiplying these estimates stalls the optimizer. A table's size comes from its files instead.
    """
    path = generate_shared_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Folder:
    """A folder on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._hadoop_path(self.path).toUri().toASCIIString()

    def resolve(self, path: str) -> str:
        """Resolve a relative path against this folder, leaving absolute paths as they are."""
        return self._hadoop_path(self.path, path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return sorted(path.getName() for path in self._glob(pattern))

    def finished(self, pattern: str) -> list[str]:
        """Return the names of matching subfolders that contain a ``_SUCCESS`` marker."""
        return sorted(
            path.getParent().getName() for path in self._glob(f"{pattern}/_SUCCESS")
        )

    def unused(self, prefix: str) -> str:
        """Return the first unused name in the sequence ``prefix-1``, ``prefix-2`` and so on."""
        existing = set(self.names(f"{prefix}-*"))
        return next(
            name
            for suffix in itertools.count(1)
            if (name := f"{prefix}-{suffix}") not in existing
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._system.createNewFile(self._hadoop_path(self / name))

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file."""
        stream = self._system.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def receive(self, path: str, name: str) -> None:
        """Move completed output into this folder as ``name``, so that it becomes visible atomically."""
        self._system.mkdirs(self._hadoop_path(self.path))
        if not self._system.rename(
            self._hadoop_path(path), self._hadoop_path(self / name)
        ):
            raise OSError(f"could not move {path} to {self / name}")

    def _glob(self, pattern: str) -> list:
        return [
            entry.getPath()
            for entry in self._system.globStatus(self._hadoop_path(self / pattern))
            or []
        ]
