"""Export a random forest as rules: one SQL predicate on the curated table per leaf."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.measures import is_conversion
from offermill.functions.ratios import safe_divide
from offermill.ml.features import SPEND_BIN
from offermill.ml.model import PurchaseModel
from offermill.ml.profiles import SPEND
from offermill.ml.trees import Split
from offermill.schemas import CURATED_SCHEMA
from offermill.session import create_small_dataframe

_RULES_SCHEMA = "tree int, leaf int, rule string, prediction int, needs_amount boolean"
_COUNT_COLUMNS = ["offers", "responses", "conversions"]


def export_rules(model: PurchaseModel, history: DataFrame) -> DataFrame:
    """Return one row per leaf with its ``rule``, ``prediction`` and metrics over the full history.

    ``history.where(rule)`` selects exactly the ``offers`` counted here, and ``reach`` is their
    fraction of the table. Counts come from leaf assignments, which avoids evaluating every rule.
    """
    if list(model.inputs.numeric) != [SPEND]:
        raise ValueError(
            f"rules can be written only if {SPEND} is the one numeric feature"
        )
    rules = create_small_dataframe(
        history.sparkSession, list(_iter_rules(model)), _RULES_SCHEMA
    )
    if model.forest:
        rule_counts = rules.join(
            _aggregate_by_leaf(model, history), ["tree", "leaf"], "left"
        )
    else:
        rule_counts = rules.withColumns(
            {"has_amount": F.lit(True)} | dict.fromkeys(_COUNT_COLUMNS, F.lit(0))
        )
    # Offers with a null amount are still assigned a leaf, but match no predicate on the amount.
    matches_rule = F.col("has_amount") | ~F.col("needs_amount")
    return (
        rule_counts.groupBy("tree", "leaf", "rule", "prediction")
        .agg(
            *[
                F.sum(F.when(matches_rule, F.col(name)).otherwise(0)).alias(name)
                for name in _COUNT_COLUMNS
            ]
        )
        .withColumn("reach", safe_divide("offers", F.lit(history.count())))
        .withColumn("conversion_rate", safe_divide("conversions", "responses"))
    )


def _aggregate_by_leaf(model: PurchaseModel, history: DataFrame) -> DataFrame:
    offers = history.select(
        *model.inputs.columns, "conversion", F.lit(1).alias("offers")
    )
    vectors = model.features.transform(model.merge_alike(offers))
    leaf_assignments = model.forest.copy().setLeafCol("leaves").transform(vectors)
    return (
        leaf_assignments.select(
            "*", F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
        )
        .groupBy(
            "tree",
            F.col("leaf").cast("int"),
            F.col(SPEND).isNotNull().alias("has_amount"),
        )
        .agg(
            F.sum("offers").alias("offers"),
            F.sum(F.when(F.col("conversion").isNotNull(), F.col("offers"))).alias(
                "responses"
            ),
            F.sum(F.when(is_conversion(), F.col("offers"))).alias("conversions"),
        )
        .fillna(0, _COUNT_COLUMNS)
    )


def _iter_rules(model: PurchaseModel) -> Iterator[tuple]:
    writer = _RuleWriter(model)
    for leaf in model.leaves:
        amount_conditions = writer.amount_conditions(leaf.path)
        rule = (
            " AND ".join([*amount_conditions, *writer.category_conditions(leaf.path)])
            or "TRUE"
        )
        yield leaf.tree, leaf.number, rule, leaf.prediction, bool(amount_conditions)


class _RuleWriter:
    """Translates splits on the scaled feature vector into SQL predicates on the source columns."""

    def __init__(self, model: PurchaseModel):
        self._features = model.features
        self._slots = model.features.describe(
            s.slot for leaf in model.leaves for s in leaf.path
        )
        bin_edges = model.features.statistics.cuts.get(SPEND, ())
        self._bin_starts = [-math.inf, *map(math.ceil, bin_edges), math.inf]

    def amount_conditions(self, path: Sequence[Split]) -> list[str]:
        """Return predicates for the path's range ``low <= amount < high`` and any excluded bins."""
        low, high, excluded_ranges = -math.inf, math.inf, []
        for split in path:
            feature, category = self._slots[split.slot]
            if feature == SPEND:
                start, end = (
                    self._features.first_whole_above(SPEND, split.threshold),
                    math.inf,
                )
            elif feature == SPEND_BIN:
                start, end = self._bin_starts[int(category) : int(category) + 2]
            else:
                continue
            if split.above:
                low, high = max(low, start), min(high, end)
            else:
                excluded_ranges.append((start, end))
        for start, end in sorted(excluded_ranges):
            low = end if start <= low < end else low
        for start, end in sorted(excluded_ranges, reverse=True):
            high = start if start < high <= end else high
        return [
            *([f"{SPEND} >= {low}"] if low > -math.inf else []),
            *([f"{SPEND} < {high}"] if high < math.inf else []),
            *(
                f"{SPEND} NOT BETWEEN {start} AND {end - 1}"
                for start, end in sorted(excluded_ranges)
                if low < start and end < high
            ),
        ]

    def category_conditions(self, path: Sequence[Split]) -> list[str]:
        """Return one predicate per column: ``=`` if the path requires a value, else ``NOT IN``."""
        required, excluded = {}, defaultdict(list)
        for split in path:
            feature, category = self._slots[split.slot]
            if feature in (SPEND, SPEND_BIN):
                continue
            if split.above:
                required[feature] = _to_sql_literal(feature, category)
            else:
                excluded[feature].append(_to_sql_literal(feature, category))
        return [
            *(f"{feature} = {value}" for feature, value in required.items()),
            *(
                f"({feature} IS NULL OR {feature} NOT IN ({', '.join(values)}))"
                for feature, values in excluded.items()
                if feature not in required
            ),
        ]


def _to_sql_literal(feature: str, category: str) -> str:
    if CURATED_SCHEMA[feature].dataType.typeName() != "string":
        return category
    return "'" + category.replace("\\", "\\\\").replace("'", "\\'") + "'"
