"""Binary search in sorted array columns, in steps that stay inside generated code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_count_below(
    rows: DataFrame, name: str, ascending: str, value: str, most: int
) -> DataFrame:
    """Add how many of the up to ``most`` elements of an ascending array lie below a value."""
    below = F.col(name)
    rows = rows.withColumn(name, F.lit(0))
    for stride in (2**bit for bit in reversed(range(most.bit_length()))):
        passed = F.get(ascending, below + (stride - 1)) < F.col(value)
        rows = rows.withColumn(name, F.when(passed, below + stride).otherwise(below))
    return rows
