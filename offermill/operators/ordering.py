"""Global sorting and top-N previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.operators.joins import row_salt


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort the DataFrame globally. The order of rows with equal keys is arbitrary.

    Range partitioning sends equal keys to one task, so a salted tie-breaker is added to split hot
    keys across partitions.
    """
    salt_col = "_tie_break"
    return df.withColumn(salt_col, row_salt(df)).orderBy(*keys, salt_col).drop(salt_col)


def preview(df: DataFrame, keys: Sequence[str], limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` rows by key, with a 1-based ``row_no``.

    Ties are broken by the remaining columns. Each task keeps only its local top rows, which avoids
    a full sort and shuffle.
    """
    order_by = [*keys, *(column for column in df.columns if column not in keys)]
    top_df = df.orderBy(order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(order_by)).alias("row_no"), "*"
    )
