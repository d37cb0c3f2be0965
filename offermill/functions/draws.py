"""Deterministic random draws derived from a row's key.

``rand()`` depends on a row's position within its partition. These draws depend only on the key, so
a task retried after an executor failure produces the same values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.search import with_count_below

# CDF tables extend this many standard deviations; the remaining tail is below double precision.
_POISSON_TAIL_STDDEVS = 9
_MAX_POISSON_VALUES = 2**27 - 1


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform draw from [0, 1). Different salts give independent draws."""
    key_hash = F.xxhash64(F.lit(salt), F.lit(seed), key)
    return F.shiftrightunsigned(key_hash, 11) * 2.0**-53


def build_poisson_cdf_tables(df: DataFrame, mean_col: str) -> DataFrame:
    """Build a Poisson CDF lookup table for each distinct positive mean.

    ``cumulative`` holds P(X <= k) starting at k = ``lowest``. The recurrence
    P(k) = P(k - 1) * mean / k avoids factorials. Each table has about 18 * sqrt(mean) entries.
    """
    half_width = _POISSON_TAIL_STDDEVS * (F.sqrt(mean_col) + 2)
    min_k = F.greatest(F.floor(F.col(mean_col) - half_width), F.lit(0)).alias("lowest")
    k_values = F.explode(F.sequence("lowest", F.ceil(F.col(mean_col) + half_width)))
    full_window = Window.partitionBy(mean_col)
    running_window = full_window.orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = F.when(
        F.col("k") > F.col("lowest"), F.log(F.col(mean_col) / F.col("k"))
    ).otherwise(0)
    return (
        df.select(mean_col, min_k)
        .distinct()
        .withColumn("k", k_values)
        .withColumn("odds", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "chance",
            F.sum("odds").over(running_window) / F.sum("odds").over(full_window),
        )
        .groupBy(mean_col, "lowest")
        .agg(F.sort_array(F.collect_list("chance")).alias("cumulative"))
    )


def with_poisson_draw(
    df: DataFrame, output_col: str, uniform_draw: Column
) -> DataFrame:
    """Add an exact Poisson draw by inverse CDF sampling. Rows must be joined to their CDF table."""
    uniform_df = df.withColumn("_chance", uniform_draw)
    indexed_df = with_count_below(
        uniform_df, output_col, "cumulative", "_chance", _MAX_POISSON_VALUES
    )
    return indexed_df.withColumn(output_col, F.col(output_col) + F.col("lowest")).drop(
        "_chance"
    )
