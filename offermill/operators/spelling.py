"""Find likely misspellings of more frequent values, without pairwise comparison.

Take two strings within edit distance two, and strip their longest common prefix and suffix. What
remains of each is a shared middle with at most one character on either side. So both can be written
as ``prefix ? middle ? suffix``, where ``?`` is zero or one character; and any two strings matching
one such *pattern* are within edit distance two. The most frequent match is then the minimum rank
per pattern.

The number of patterns a string matches is quadratic in its length, but a longest common prefix can
only end at a *branch point* of the prefix trie, and likewise for suffixes. At a branch point, at
least one of two strings takes a *light edge* (any but the most common branch), which a string can
do only logarithmically often. So a value emits the patterns where it takes a light edge at the
prefix or the suffix, and those where another value with the same prefix takes one at both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.parsing import lower_ascii
from offermill.operators.cumulative import running_totals
from offermill.operators.joins import lookup_join
from offermill.operators.segments import totals_by_segment
from offermill.session import repartition_across_cores
from offermill.sources.workspace import checkpoint_to_parquet

_MAX_EDIT_DISTANCE = 2
_VALUE_KEY = ["column_name", "rank"]
_PATTERN_KEY = ["pattern_high", "pattern_low"]


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = ("customer_location", "channel")
) -> DataFrame:
    """Match each value to the most frequent one within two edits, if strictly more frequent.

    Leading and trailing spaces and ASCII case are ignored. Ties go to the first by code point.
    """
    values = checkpoint_to_parquet(_rank_values_by_frequency(df, columns))
    patterns = checkpoint_to_parquet(
        _hash_candidate_patterns(
            values, checkpoint_to_parquet(_find_branch_points(values))
        )
    )
    pattern_ranks = (
        patterns.groupBy(_PATTERN_KEY)
        .agg(F.min("rank").alias("suggested"), F.max("rank").alias("rarest"))
        .filter(F.col("suggested") < F.col("rarest"))
    )
    best_matches = (
        patterns.join(pattern_ranks, _PATTERN_KEY)
        .groupBy(_VALUE_KEY)
        .agg(F.min("suggested").alias("suggested"))
    )
    suggestions = values.toDF(
        "column_name", "suggested", "suggestion", "suggestion_rows", "target"
    )
    return (
        values.join(best_matches, _VALUE_KEY)
        .join(suggestions, ["column_name", "suggested"])
        .filter(F.col("suggestion_rows") > F.col("rows"))
        .select(
            "column_name",
            F.col("value").alias("variant"),
            "suggestion",
            F.col("rows").alias("variant_rows"),
            "suggestion_rows",
            F.levenshtein("text", "target", _MAX_EDIT_DISTANCE).alias("distance"),
        )
    )


def _rank_values_by_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's values by descending frequency, so later shuffles need not carry text."""
    counts = totals_by_segment(df, columns, [F.count("*").alias("rows")])
    non_null = counts.filter(F.col("segment").isNotNull()).withColumn(
        "values", F.lit(1)
    )
    ranked = running_totals(
        non_null, ["dimension"], [F.desc("rows"), "segment"], ["values"]
    )
    text = lower_ascii(F.trim("segment"))
    return ranked.select(
        F.col("dimension").alias("column_name"),
        F.col("values_through").alias("rank"),
        F.col("segment").alias("value"),
        "rows",
        text.alias("text"),
    )


def _find_branch_points(values: DataFrame) -> DataFrame:
    """Return each value's branch point ``depth`` from either end; ``strays`` flags light edges."""
    chars = F.array_append(F.split("reading", ""), "")
    prefix_window = (
        Window.partitionBy(*_VALUE_KEY, "backwards")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A hash collision between prefixes can only add a redundant branch point.
    prefix_hash = F.bit_xor(F.xxhash64("depth", "letter")).over(prefix_window)
    edges = (
        repartition_across_cores(values, _VALUE_KEY)
        .select(
            *_VALUE_KEY,
            F.posexplode(F.array("text", F.reverse("text"))).alias(
                "backwards", "reading"
            ),
        )
        .select(*_VALUE_KEY, "backwards", F.posexplode(chars).alias("depth", "letter"))
        .withColumn("stem", F.xxhash64("column_name", "backwards", prefix_hash))
    )
    edges = checkpoint_to_parquet(edges.withColumn("letter", F.xxhash64("letter")))
    branching_nodes = (
        edges.groupBy("stem", "letter")
        .count()
        .groupBy("stem")
        .agg(F.count("*").alias("ways"), F.max_by("letter", "count").alias("usual"))
        .filter(F.col("ways") > 1)
    )
    branch_points = lookup_join(edges, branching_nodes, ["stem"], how="inner")
    is_light_edge = (F.col("letter") != F.col("usual")).alias("strays")
    return branch_points.select(
        *_VALUE_KEY, "backwards", "depth", "stem", is_light_edge
    )


def _candidate_splits(values: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Return candidate suffix lengths (``tails``) for each value and prefix length (``head``)."""
    is_suffix = F.col("backwards") == 1
    is_light_edge = F.col("strays")
    suffixes = branch_points.filter(is_suffix).groupBy(_VALUE_KEY)
    suffixes = suffixes.agg(
        F.collect_list("depth").alias("all_tails"),
        F.collect_list(F.when(is_light_edge, F.col("depth"))).alias("stray_tails"),
    )
    required_suffixes = (
        branch_points.filter(~is_suffix & is_light_edge)
        .join(suffixes, _VALUE_KEY)
        .select("stem", F.explode("stray_tails").alias("tail"))
        .groupBy("stem")
        .agg(F.collect_set("tail").alias("asked_tails"))
    )
    prefix = F.struct(F.col("depth").alias("head"), "strays", "asked_tails")
    prefixes = lookup_join(
        branch_points.filter(~is_suffix), required_suffixes, ["stem"]
    ).groupBy(_VALUE_KEY)
    prefixes = prefixes.agg(F.collect_list(prefix).alias("starts"))
    joined = values.join(prefixes, _VALUE_KEY, "left").join(
        suffixes, _VALUE_KEY, "left"
    )

    # Equal strings never branch; after a pure insertion the common suffix ends at the common prefix.
    length = F.col("length")
    no_required_suffixes = F.array().alias("asked_tails")
    full_prefix = F.struct(
        length.alias("head"), F.lit(False).alias("strays"), no_required_suffixes
    )
    adjacent_suffixes = F.sequence(
        length - F.col("head") - _MAX_EDIT_DISTANCE, length - F.col("head")
    )
    branch_suffixes = F.when(is_light_edge, _array_or_empty("all_tails")).otherwise(
        F.concat(_array_or_empty("stray_tails"), _array_or_empty("asked_tails"))
    )
    return (
        repartition_across_cores(joined, _VALUE_KEY)
        .select(
            "*", F.inline(F.concat(_array_or_empty("starts"), F.array(full_prefix)))
        )
        .withColumn("tails", F.array_union(branch_suffixes, adjacent_suffixes))
    )


def _hash_candidate_patterns(values: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Return the 128-bit hash of each pattern a value could share with a near match."""
    # A fixed width of four bytes per character lets substring copy a slice without scanning.
    encoded = values.withColumn("letters", F.encode("text", "UTF-32"))
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    length = F.col("length")
    start = prefix_len + F.col("first_gap")
    end = length - suffix_len - F.col("second_gap")
    parts = [
        _slice_chars(F.lit(0), prefix_len),
        _slice_chars(start, end),
        _slice_chars(length - suffix_len, length),
    ]
    hashes = [
        F.xxhash64(F.lit(name), "column_name", *parts).alias(name)
        for name in _PATTERN_KEY
    ]
    return (
        _candidate_splits(encoded.withColumn("length", F.length("text")), branch_points)
        .withColumn("tail", F.explode("tails"))
        .withColumn("first_gap", _explode_zero_one())
        .withColumn("second_gap", _explode_zero_one())
        .filter((suffix_len >= 0) & (start <= end))
        .select(*_VALUE_KEY, *hashes)
    )


def _slice_chars(start: Column, end: Column) -> Column:
    return F.substring("letters", 4 * start + 1, 4 * (end - start))


def _array_or_empty(column: str) -> Column:
    return F.coalesce(column, F.array())


def _explode_zero_one() -> Column:
    return F.explode(F.lit([0, 1]))
