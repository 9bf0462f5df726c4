"""Built-in benchmark suite for arbitrary-precision arithmetic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perfdelta.sources.schemas import TABLES

# The functions under test with their axis labels. Sizes are measured in base-10000 digits.
FUNCTIONS = [
    ("numeric_add", "var1ndigits", "var2ndigits"),
    ("numeric_mul", "var1ndigits", "var2ndigits"),
    ("numeric_div", "var1ndigits", "var2ndigits"),
    ("numeric_sqrt", "ndigits", None),
]
MAX_OPERAND_SIZE = 16384

# Multiplications of equal-sized operands that fill the grid's gap between sizes 4 and 8.
EXTRA_CASES = [("numeric_mul", 5, 5), ("numeric_mul", 6, 6), ("numeric_mul", 7, 7)]


def build_arithmetic_suite_request(
    spark: SparkSession, watched_paths: Sequence[str], request_id: int = 1
) -> DataFrame:
    """Build the ``suite_requests`` row for the ``numeric`` suite and its 1,275 tests."""
    request = dict(
        request_id=request_id,
        name="numeric",
        generate_function="draw_integer",
        hash_function="digest_integer",
        max_size=MAX_OPERAND_SIZE,
        watched_paths=list(watched_paths),
        function_specs=FUNCTIONS,
        extra_cases=EXTRA_CASES,
    )
    return spark.createDataFrame([request], TABLES["suite_requests"].ddl)
