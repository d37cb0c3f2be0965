"""Mix sources to target weights by fitting whole documents to each source's token budget."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm.knapsack import fit_target
from offermill.llm.selection import broadcast_keys_if_small
from offermill.llm.texts import word_count
from offermill.operators.cumulative import running_totals
from offermill.operators.joins import equi_join, lookup_join
from offermill.sources.workspace import checkpoint_to_parquet

_QUOTAS_SCHEMA = (
    "source string, size long, source_size long, target double, passes long, extra long"
)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with nulls last.
    """
    sources = documents.select("source").distinct().withColumn("place", F.lit(1))
    ranked = running_totals(sources, [], [F.asc_nulls_last("source")], ["place"])
    pattern_index = ((F.col("place_through") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, pattern)))[pattern_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The budget is ``budget_share`` of the total size, allocated to sources by ``weight``. Each
    target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to
    the other sources by weight. A source is repeated in full as many times as its target allows.
    For the remainder, its documents are counted by exact size, a knapsack solver chooses how many
    of each size to sample, and ``seed`` determines which ones.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
    The result is independent of partitioning. ``size`` defaults to the word count of ``text``; a
    null size counts as 0. A null source is treated as a regular source, and sources without a
    positive weight are not sampled. Rows with the same id and source (compared null-safely) count
    as one document with their sizes summed. Other columns are ignored.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    row_sizes = documents.select("doc_id", "source", size.alias("size"))
    doc_sizes = checkpoint_to_parquet(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    histogram = checkpoint_to_parquet(doc_sizes.groupBy("source", "size").count())
    targets = _compute_targets(histogram, weights, budget_share, max_repeats)
    quotas = _compute_quotas(
        lookup_join(histogram, targets, ["source"]), max_repeats, seed
    )

    hashed = doc_sizes.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "doc_id"), "place": F.lit(1)}
    )
    ranked = running_totals(hashed, ["source", "size"], ["draw", "doc_id"], ["place"])
    copies = F.col("passes") + (F.col("place_through") <= F.col("extra")).cast("int")
    return lookup_join(ranked, quotas, ["source", "size"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row, unchanged, according to its document's ``copies`` in the plan."""
    join_keys = ["doc_id", "source"]
    copy_counts = broadcast_keys_if_small(
        plan.filter(F.col("copies") > 0).select(*join_keys, "copies")
    )
    rows = documents.select(*join_keys, F.struct("*").alias("document"))
    joined = equi_join(rows, copy_counts, join_keys, "inner", nulls_match=True)
    return joined.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's token target by water-filling.

    The tokens per unit of weight increase until the budget is met or every weighted source is
    capped.
    """
    source_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    positive_weights = weights.filter(F.col("weight") > 0).groupBy("source")
    sources = equi_join(
        histogram.groupBy("source").agg(source_size),
        positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        nulls_match=True,
    )
    sources = checkpoint_to_parquet(sources.fillna({"weight": 0.0}))
    cap = max_repeats * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") > cap
        total, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        next_level = (
            (budget_share * total - capped_tokens) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_level <= level:
            target = F.least(cap.cast("double"), level * F.col("weight"))
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _compute_quotas(histogram: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Compute the number of full ``passes`` and ``extra`` document copies per source and size.

    Each task receives one row per distinct size; a source of n tokens has at most sqrt(2n) + 1.
    """

    def fit_source(source_table: pa.Table) -> pa.Table:
        source_table = source_table.sort_by("size")
        sizes = source_table["size"].to_numpy()
        counts = source_table["count"].to_numpy()
        target = round(source_table["target"][0].as_py())
        passes, extra = divmod(
            fit_target(sizes, counts, target, max_repeats, seed), counts
        )
        quotas = source_table.select(["source", "size", "source_size", "target"])
        return quotas.append_column("passes", [passes]).append_column("extra", [extra])

    return histogram.groupBy("source").applyInArrow(fit_source, _QUOTAS_SCHEMA)
