"""Benchmarking defaults and task sizing configuration."""

import math

from pyspark.sql import SparkSession

DEFAULT_BASELINE = "ba5eba5eba5eba5eba5eba5eba5eba5eba5eba5e"
"""Hash of the commit after which history is benchmarked."""

TARGET_RESULTS = 10
"""Target number of results for each required test, per commit and system."""

MIN_R_SQUARED = 0.99
"""Minimum r-squared for an acceptable linear fit of timing samples."""

MEASURE_TYPES = ("time", "cycles")

ROWS_PER_TASK_CONF = "spark.perfdelta.rowsPerTask"
"""Session config key: maximum number of rows from one group assigned to a single task."""

BROADCAST_ROWS_CONF = "spark.perfdelta.broadcastRows"
"""Session config key: maximum row count for broadcasting a key table of known size."""


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "200000"))


def compute_partition_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the session's shuffle partition count, increased if ``n_rows`` would exceed the per-task row limit."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / get_rows_per_task(spark)),
    )
