"""Category indices as DataFrames, for inspecting how the model encodes live offers.

Indexing matches ``features``, but nothing is collected to the driver, so these functions work at
any cardinality. Categories are compared as exact strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.ratios import safe_divide
from offermill.operators.cumulative import running_totals
from offermill.operators.feeds import row_counts
from offermill.operators.joins import fits_broadcast, lookup_join
from offermill.operators.segments import counts_by_segment
from offermill.schemas import CATEGORY_COLUMNS
from offermill.sources.workspace import checkpoint_to_parquet


def index_categories(
    history: DataFrame, live: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Index each feature's categories from 0, by descending frequency in ``history``.

    Nulls and categories that occur only in ``live`` share the next unused index.
    """
    counts = counts_by_segment({"history": history, "live": live}, features)
    is_known = F.col("segment").isNotNull() & (F.col("history_rows") > 0)
    ranked = running_totals(
        counts.withColumn("known", is_known.cast("int")),
        ["dimension"],
        [F.desc("history_rows"), "segment"],
        ["known"],
    )
    index = F.when(is_known, F.col("known_through") - 1).otherwise(F.col("known_total"))
    return ranked.select(
        F.col("dimension").alias("feature"),
        F.col("segment").alias("category"),
        index.cast("int").alias("category_index"),
        "history_rows",
        "live_rows",
    )


def one_hot_slots(
    history: DataFrame, offers: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Add a sparse one-hot encoding: the vector ``width`` and each active ``<feature>_slot``.

    Categories in ``history`` are assigned consecutive slots, in feature order. Null and unseen
    values get a null slot.
    """
    known_categories = counts_by_segment({"history": history}, features).dropna(
        subset="segment"
    )
    position = F.array_position(F.lit(list(features)), F.col("dimension"))
    slots = checkpoint_to_parquet(
        running_totals(
            known_categories.withColumns({"place": position, "slots": F.lit(1)}),
            [],
            ["place", F.desc("history_rows"), "segment"],
            ["slots"],
        ).select(
            "dimension",
            "segment",
            (F.col("slots_through") - 1).cast("int").alias("slot"),
        )
    )
    can_broadcast = fits_broadcast(slots)
    encoded = offers.withColumn("width", F.lit(slots.count()))
    for feature in features:
        lookup = slots.filter(F.col("dimension") == feature).select(
            F.col("segment").try_cast(offers.schema[feature].dataType).alias(feature),
            F.col("slot").alias(f"{feature}_slot"),
        )
        encoded = lookup_join(encoded, lookup.dropna(), [feature], can_broadcast)
    return encoded


def category_drift(
    history: DataFrame, live: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count unseen live categories and compute the total variation distance for each feature."""
    sources = {"history": history, "live": live}
    history_share, live_share = (
        safe_divide(f"{source}_rows", F.lit(total))
        for source, total in row_counts(sources).items()
    )
    is_unseen = F.col("segment").isNotNull() & (F.col("history_rows") == 0)
    drift = (
        counts_by_segment(sources, features)
        .groupBy(F.col("dimension").alias("feature"))
        .agg(
            F.count_if(is_unseen).alias("unseen_categories"),
            F.sum(F.when(is_unseen, F.col("live_rows"))).alias("unseen_rows"),
            (F.sum(F.abs(history_share - live_share)) / 2).alias("distance"),
        )
    )
    all_features = history.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    # Clamp to 1, since floating-point error can push the summed shares slightly above it.
    distance = F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance"))
    return (
        all_features.join(drift, "feature", "left")
        .fillna(0, ["unseen_categories", "unseen_rows"])
        .withColumn("distance", distance)
    )
