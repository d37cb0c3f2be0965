"""Model input columns and profiles, the distinct combinations of their values.

The number of profiles plateaus as the table grows. Fitting features on profile counts scans the
table once instead of once per stage, and computing results once per profile replaces per-row
inference with a lookup join.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import offer_count
from offermill.operators.joins import lookup_join
from offermill.schemas import CATEGORY_COLUMNS
from offermill.session import repartition_across_cores
from offermill.sources.workspace import checkpoint_to_parquet

SPEND = "previous_spend"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. Each numeric column is also split into ``bins`` quantile bins."""

    numeric: Sequence[str] = (SPEND,)
    categorical: Sequence[str] = CATEGORY_COLUMNS
    bins: int | None = 5

    def __post_init__(self) -> None:
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise ValueError("name at least one feature column, and each only once")

    @property
    def columns(self) -> tuple[str, ...]:
        """The numeric columns followed by the categorical columns."""
        return (*self.numeric, *self.categorical)

    @property
    def binned(self) -> dict[str, str]:
        """Mapping from each bin column to its numeric source column."""
        return {f"{name}_binned": name for name in self.numeric if self.bins}

    def without(self, column: str) -> "FeatureSet":
        """Return a copy that excludes the given column and its bins."""
        numeric = tuple(name for name in self.numeric if name != column)
        categorical = tuple(name for name in self.categorical if name != column)
        return replace(self, numeric=numeric, categorical=categorical)

    def is_complete(self) -> Column:
        """Return a predicate for rows with no null numeric features. Categories may be null."""
        return reduce(
            and_, (F.col(name).isNotNull() for name in self.numeric), F.lit(True)
        )


ALL_FEATURES = FeatureSet()
FEATURE_COLUMNS = ALL_FEATURES.columns


def count_profiles(
    offers: DataFrame, *other_columns: str, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Count the ``offers`` for each complete profile and checkpoint the result."""
    complete_offers = offers.filter(features.is_complete())
    return checkpoint_to_parquet(
        complete_offers.groupBy(*features.columns, *other_columns).agg(offer_count())
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. The result is null if any condition is null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def apply_by_profile(
    offers: DataFrame,
    features: FeatureSet,
    interval_columns: dict[str, Column],
    transform: Callable[[DataFrame], DataFrame],
    known_profiles: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the distinct profiles and join the added columns back to the offers.

    Numeric values with equal ``interval_columns`` are reduced to one representative, so
    ``transform`` must treat them as equivalent. Representatives come from the offers or, if given,
    from ``known_profiles``, which must cover every offer.
    """
    join_keys = [*interval_columns, *features.categorical]
    source = offers if known_profiles is None else known_profiles
    profiles = merge_equivalent_profiles(
        source.select(*features.columns), features, interval_columns
    )
    profile_results = transform(
        repartition_across_cores(profiles.drop("offers"), join_keys)
    ).drop(*features.numeric)
    return lookup_join(
        offers.withColumns(interval_columns), profile_results, join_keys
    ).drop(*interval_columns)


def merge_equivalent_profiles(
    df: DataFrame, features: FeatureSet, interval_columns: dict[str, Column]
) -> DataFrame:
    """Merge rows that differ only in numeric values within an interval, summing any ``offers``."""
    other_columns = [
        name for name in df.columns if name not in ("offers", *features.numeric)
    ]
    total_offers = F.sum("offers" if "offers" in df.columns else F.lit(1)).alias(
        "offers"
    )
    min_values = [F.min(name).alias(name) for name in features.numeric]
    return (
        df.withColumns(interval_columns)
        .groupBy(*interval_columns, *other_columns)
        .agg(total_offers, *min_values)
    )
