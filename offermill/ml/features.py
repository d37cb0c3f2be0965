"""The model's feature stages: bin, index, one-hot encode, assemble and scale.

Spark ML's built-in stages hold all categories in one process's memory, do not support weights and
each scan the data. These stages are fitted on weighted profiles and store categories in a table.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offermill.ml.profiles import (
    ALL_FEATURES,
    SPEND,
    FeatureSet,
    apply_by_profile,
    count_true,
)
from offermill.operators.cumulative import exact_quantiles, running_totals
from offermill.operators.feeds import cast_money
from offermill.operators.joins import equi_join, fits_broadcast, lookup_join
from offermill.operators.segments import totals_by_segment
from offermill.session import create_small_dataframe
from offermill.sources import folders
from offermill.sources.tables import current_location, new_version
from offermill.sources.workspace import checkpoint_to_parquet

SPEND_BIN = "previous_spend_binned"
FEATURES = "features"

# Scaled value of a vector entry that was constant in training.
_SCALED_MIDPOINT = 0.5
_VOCABULARY_SCHEMA = "label string, slot int, offers long"


class FeatureSlot(NamedTuple):
    """The feature and category encoded by a vector slot. Numeric features have no category."""

    feature: str
    category: str | None


def bin_previous_spend(
    offers: DataFrame, num_bins: int = ALL_FEATURES.bins
) -> DataFrame:
    """Return each distinct previous spend with its ``row_count`` and zero-based quantile bin."""
    spend_counts = checkpoint_to_parquet(
        offers.groupBy(SPEND).agg(F.count("*").alias("row_count"))
    )
    return spend_counts.withColumn(
        SPEND_BIN,
        _bin_index(
            SPEND, _compute_bin_edges(spend_counts, SPEND, num_bins, "row_count")
        ),
    )


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted parameters of the feature stages, excluding the vocabulary."""

    cuts: Mapping[str, Sequence[float]]
    ranges: Mapping[str, Sequence[float | None]]
    offers: int
    width: int
    constant_slots: Sequence[int]
    small_vocabulary: bool
    band_tops: Mapping[str, Sequence[float]] = field(default_factory=dict)


@dataclass(frozen=True)
class FeatureStages:
    """Fitted stages that encode an offer as scaled numeric features followed by one-hot indicators.

    ``vocabulary`` maps each known ``label``, formatted as ``feature=category``, to its vector
    ``slot``. Slots are ordered by feature, then by descending category frequency.
    """

    features: FeatureSet
    statistics: FeatureStatistics
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, profiles: DataFrame, features: FeatureSet = ALL_FEATURES
    ) -> "FeatureStages":
        """Fit all stages on training profiles."""
        bin_edges = {
            n: _compute_bin_edges(profiles, n, features.bins, "offers")
            for n in features.binned.values()
        }
        min_max_exprs = [
            F.array(F.min(n), F.max(n)).cast("array<double>") for n in features.numeric
        ]
        total_offers, *ranges = profiles.agg(
            F.zeroifnull(F.sum("offers")), *min_max_exprs
        ).first()
        vocabulary = _build_vocabulary(
            profiles.withColumns(_bin_columns(features, bin_edges)), features
        )
        # Safe to collect: each feature has at most one category shared by every offer.
        constant_slots_expr = F.collect_list(
            F.when(F.col("offers") == total_offers, F.col("slot"))
        )
        num_indicators, constant_slots = vocabulary.agg(
            F.count("*"), constant_slots_expr
        ).first()
        statistics = FeatureStatistics(
            bin_edges,
            dict(zip(features.numeric, ranges)),
            total_offers,
            len(features.numeric) + num_indicators,
            constant_slots,
            fits_broadcast(vocabulary),
        )
        return cls(features, statistics, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStages":
        """Load the latest version of the stages saved under a path."""
        folder = current_location(spark, path)
        features, statistics = json.loads(
            folders.read_text(spark, f"{folder}/stages.json")
        )
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        return cls(FeatureSet(**features), FeatureStatistics(**statistics), vocabulary)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the stages as a new version under a path."""
        with new_version(spark, path) as folder:
            self.write(folder)

    def write(self, folder: str) -> None:
        """Write the stages to a folder, which must not already contain saved stages."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        metadata_json = json.dumps([asdict(self.features), asdict(self.statistics)])
        folders.write_text(
            self.vocabulary.sparkSession, f"{folder}/stages.json", metadata_json
        )

    def banded(self, profiles: DataFrame, num_bands: int) -> "FeatureStages":
        """Return a copy that maps numeric values to their training quantile band's upper bound.

        A forest with ``num_bands`` bins splits only between these bands, so it loses no information.
        """
        upper_bounds = {
            name: _compute_band_upper_bounds(profiles, name, num_bands)
            for name in self.features.numeric
        }
        return replace(
            self, statistics=replace(self.statistics, band_tops=upper_bounds)
        )

    def transform(self, offers: DataFrame) -> DataFrame:
        """Add the bins, ``known_categories`` and a sparse ``features`` vector. Supports streaming.

        Null and unseen categories set no indicator. A null numeric value becomes a NaN entry.
        """
        numeric_values = [
            F.coalesce(value, F.lit(float("nan"))) for value in self._numbers()
        ]
        numeric_slots = F.lit(list(range(len(numeric_values)))).cast("array<int>")
        vector_struct = F.struct(
            F.lit(0).alias("type"),
            F.lit(self.statistics.width).alias("size"),
            F.concat(numeric_slots, "_slots").alias("indices"),
            F.concat(
                F.array(*numeric_values), F.transform("_slots", self._indicator)
            ).alias("values"),
        )
        # Parsing JSON is the only way to construct a sparse vector in Spark SQL.
        wrapper_schema = StructType([StructField(FEATURES, VectorUDT())])
        vector = F.from_json(
            F.to_json(F.struct(vector_struct.alias(FEATURES))), wrapper_schema
        )[FEATURES]
        return self._indexed(offers).withColumn(FEATURES, vector).drop("_slots")

    def tabulate(self, offers: DataFrame) -> DataFrame:
        """Encode complete raw offers like ``transform``, but with ``features`` as a dense array.

        Also adds its components, ``scaled_numbers`` and ``scaled_indicators``. Indicators depend
        only on bins and categories, so they are computed once per combination. Stages fitted on
        empty input have no indicators and no scaling range, so their numeric values are null.
        """
        offset = len(self.features.numeric)
        width = self.statistics.width

        def add_indicators(profiles: DataFrame) -> DataFrame:
            indicators = F.transform(
                F.slice(F.sequence(F.lit(offset), F.lit(width)), 1, width - offset),
                lambda slot: F.array_contains("_slots", slot).cast("int")
                * self._indicator(slot),
            )
            return (
                self._indexed(profiles)
                .withColumn("scaled_indicators", indicators)
                .drop("_slots")
            )

        complete_offers = cast_money(offers).filter(self.features.is_complete())
        return (
            apply_by_profile(
                complete_offers, self.features, self.steps({}), add_indicators
            )
            .withColumn(
                "scaled_numbers", F.array(*self._numbers()).cast("array<double>")
            )
            .withColumn(FEATURES, F.concat("scaled_numbers", "scaled_indicators"))
        )

    def steps(self, thresholds: Mapping[int, Iterable[float]]) -> dict[str, Column]:
        """Return an interval index per numeric feature, split at its bin edges and thresholds."""
        interval_columns = {}
        for slot, (name, scaled) in enumerate(
            zip(self.features.numeric, self._numbers())
        ):
            num_exceeded = count_true(
                scaled > threshold for threshold in thresholds.get(slot, ())
            )
            interval_columns[f"_step_{name}"] = (
                _bin_index(name, self.statistics.cuts.get(name, ())) + num_exceeded
            )
        return interval_columns

    def band_steps(self) -> dict[str, Column]:
        """Return the ``steps`` interval indices that change wherever the banded vector does."""
        upper_bounds = [
            self._scaled_tops(name).values() for name in self.features.numeric
        ]
        return self.steps(dict(enumerate(upper_bounds)))

    @property
    def is_empty(self) -> bool:
        """Whether the training data was empty or produced no vector slots."""
        return not (self.statistics.offers and self.statistics.width)

    def categories(self, feature: str) -> DataFrame:
        """Return each known ``category`` of a feature, as a string, with its ``slot``."""
        feature_vocabulary = self.vocabulary.filter(
            F.col("label").startswith(f"{feature}=")
        )
        return feature_vocabulary.select(
            F.substr("label", F.lit(len(feature) + 2)).alias("category"), "slot"
        )

    def describe(self, slots: Iterable[int]) -> dict[int, FeatureSlot]:
        """Map the given slots, and all numeric slots, to their feature and category."""
        vocabulary_rows = self.vocabulary.filter(
            F.col("slot").isin(sorted(set(slots)))
        ).collect()
        numeric_slots = {
            slot: FeatureSlot(name, None)
            for slot, name in enumerate(self.features.numeric)
        }
        return numeric_slots | {
            row.slot: FeatureSlot(*row.label.split("=", 1)) for row in vocabulary_rows
        }

    def first_whole_above(self, feature: str, scaled_threshold: float) -> int:
        """Return the smallest integer feature value that exceeds the threshold after scaling."""
        if scaled_bounds := self._scaled_tops(feature):
            return (
                math.floor(
                    max(
                        bound
                        for bound in scaled_bounds
                        if scaled_bounds[bound] <= scaled_threshold
                    )
                )
                + 1
            )
        min_value, max_value = self.statistics.ranges[feature]
        nearest = round(min_value + scaled_threshold * (max_value - min_value))
        # A threshold can equal a scaled value exactly, so use the same arithmetic as the scaler.
        return (
            nearest
            if (nearest - min_value) / (max_value - min_value) > scaled_threshold
            else nearest + 1
        )

    def _numbers(self) -> list[Column]:
        upper_bounds = self.statistics.band_tops
        ranges = self.statistics.ranges
        return [
            _min_max_scale(_round_up_to_band(n, upper_bounds.get(n, ())), *ranges[n])
            for n in self.features.numeric
        ]

    def _scaled_tops(self, feature: str) -> dict[float, float]:
        min_value, max_value = self.statistics.ranges[feature]
        upper_bounds = self.statistics.band_tops.get(feature, ())
        return {
            bound: (bound - min_value) / (max_value - min_value)
            for bound in upper_bounds
            if max_value > min_value
        }

    def _indicator(self, slot: Column) -> Column:
        return F.when(
            slot.isin(list(self.statistics.constant_slots)), _SCALED_MIDPOINT
        ).otherwise(1.0)

    def _indexed(self, offers: DataFrame) -> DataFrame:
        """Add the bins, ``known_categories`` and ``_slots``, the indices of non-zero indicators."""
        bin_columns = _bin_columns(self.features, self.statistics.cuts)
        can_broadcast = self.statistics.small_vocabulary
        df = offers.withColumns(bin_columns)
        slot_columns = {
            name: f"_slot_{name}" for name in (*bin_columns, *self.features.categorical)
        }
        for name, slot_column in slot_columns.items():
            df = df.withColumn("_label", _label(F.lit(name), F.col(name)))
            lookup = self.vocabulary.select("label", "slot").toDF("_label", slot_column)
            if df.isStreaming and not can_broadcast:
                df = equi_join(df, lookup, ["_label"])
            else:
                df = lookup_join(df, lookup, ["_label"], can_broadcast)
        known_count = count_true(
            F.col(slot_columns[name]).isNotNull() for name in self.features.categorical
        )
        active_slots = F.array(
            *slot_columns.values(), *map(F.lit, self.statistics.constant_slots)
        )
        return df.select(
            *offers.columns,
            *bin_columns,
            known_count.alias("known_categories"),
            F.sort_array(
                F.array_except(active_slots, F.lit([None]).cast("array<int>"))
            ).alias("_slots"),
        )


def _compute_bin_edges(
    df: DataFrame, column: str, num_bins: int, weight_column: str
) -> list[float]:
    return sorted(
        {float(edge) for edge in exact_quantiles(df, column, num_bins, weight_column)}
    )


def _bin_index(column: str, bin_edges: Sequence[float]) -> Column:
    value = F.col(column).cast("double")
    return F.when(value.isNotNull(), count_true(value >= edge for edge in bin_edges))


def _bin_columns(
    features: FeatureSet, bin_edges: Mapping[str, Sequence[float]]
) -> dict[str, Column]:
    return {
        bin_column: _bin_index(name, bin_edges[name])
        for bin_column, name in features.binned.items()
    }


def _compute_band_upper_bounds(
    profiles: DataFrame, column: str, num_bands: int
) -> list[float]:
    """Return each band's upper bound, halfway to the first value of the next band.

    With at most ``num_bands`` distinct values, each value gets its own band.
    """
    value = F.col(column).cast("double")
    band_maxima = [
        band_max
        for (band_max,) in profiles.select(value).distinct().take(num_bands + 1)
    ]
    if len(band_maxima) > num_bands:
        band_maxima = _compute_bin_edges(profiles, column, num_bands, "offers")
    midpoints = [
        (F.min(F.when(value > band_max, value)) + band_max) / 2
        for band_max in band_maxima
    ]
    return sorted(set(profiles.agg(F.max(value), *midpoints).first()) - {None})


def _round_up_to_band(column: str, upper_bounds: Sequence[float]) -> Column:
    value = F.col(column).cast("double")
    if not upper_bounds:
        return value
    band_index = F.when(
        value.isNotNull(), count_true(value > bound for bound in upper_bounds[:-1])
    )
    return F.get(F.lit(list(upper_bounds)), band_index)


def _min_max_scale(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return F.lit(None if min_value is None else _SCALED_MIDPOINT).cast("double")
    return (value - min_value) / (max_value - min_value)


def _label(feature: Column, category: Column) -> Column:
    return F.concat(feature, F.lit("="), category.cast("string"))


def _build_vocabulary(binned_profiles: DataFrame, features: FeatureSet) -> DataFrame:
    indexed_columns = [*features.binned, *features.categorical]
    if not indexed_columns:
        return create_small_dataframe(
            binned_profiles.sparkSession, [], _VOCABULARY_SCHEMA
        )
    totals = totals_by_segment(
        binned_profiles, indexed_columns, [F.sum("offers").alias("offers")]
    )
    position = F.array_position(F.lit(indexed_columns), F.col("dimension"))
    known_categories = totals.dropna(subset="segment").withColumns(
        {"place": position, "slots": F.lit(1)}
    )
    return checkpoint_to_parquet(
        running_totals(
            known_categories, [], ["place", F.desc("offers"), "segment"], ["slots"]
        ).select(
            _label(F.col("dimension"), F.col("segment")).alias("label"),
            (F.col("slots_through") + (len(features.numeric) - 1))
            .cast("int")
            .alias("slot"),
            "offers",
        )
    )
