"""Range lookup for numeric columns that scales to many thousands of ranges."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_range_index(
    df: DataFrame, input_col: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of ``bounds`` less than or equal to ``input_col``.

    ``bounds`` must be strictly ascending and ``input_col`` must not contain nulls.
    """
    if len(bounds) == 0:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *map(float, bounds), math.inf],
        inputCol=input_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int").alias(output_col, metadata={})
    )
