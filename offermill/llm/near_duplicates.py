"""Group near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

The result is equivalent to verifying every pair within the index's radius, but pairs that are
already known to be connected are never generated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each index bucket has a *centre*, and each document is verified against up to three centres.
   This takes linear time and connects almost all of a duplicate group, regardless of its size.
3. Members outside a bucket's largest group are then compared with all other members, in tiles of
   bounded size. A tile only emits pairs that the sketches cannot rule out. Buckets that are
   oversized due to a common passage are first pruned of members that provably match no others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm.components import connected_components, replace_with_roots
from offermill.llm.hamming_index import HammingIndex
from offermill.llm.minhash import (
    are_similar,
    symmetric_difference_lower_bound,
    may_be_similar,
    find_low_overlap_documents,
    with_sketches,
)
from offermill.llm.selection import broadcast_keys_if_small
from offermill.operators.joins import salted_join
from offermill.session import get_shuffle_partitions
from offermill.sources.workspace import checkpoint_to_parquet


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching documents with a Jaccard similarity of at least ``percent``.

    ``miss_chance`` bounds the probability that a pair exactly at the threshold has signatures too
    far apart to become a candidate; it drops sharply for more similar pairs. ``tile_rows`` only
    affects task size.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 2e-5
    tile_rows: int = 512
    seed: int = 0

    @property
    def index(self) -> HammingIndex:
        """The signature layout that meets these settings."""
        return HammingIndex.for_similarity(self.percent / 100, self.miss_chance)


def find_near_duplicate_groups(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle
    yields one shingle; null text or text without words yields none and matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Rows with the same id share a group, rows with a null id are excluded, and other columns are
    ignored.
    """
    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    sketched = with_sketches(
        texts, settings.shingle_words, settings.index.symbols, settings.seed
    )
    sketches = checkpoint_to_parquet(sketched.drop("text"))
    sets = checkpoint_to_parquet(_deduplicate_shingle_sets(sketches))
    members = checkpoint_to_parquet(_bucket_members(sets, settings.index))

    member_ids = broadcast_keys_if_small(members.select("doc_id").distinct())
    sketch = F.struct("n_shingles", "signature", "parity").alias("sketch")
    member_sketches = sketches.join(member_ids, "doc_id", "left_semi").select(
        "doc_id", sketch
    )
    features = checkpoint_to_parquet(
        texts.join(member_ids, "doc_id", "left_semi").join(member_sketches, "doc_id")
    )

    centre_pairs = _find_centre_candidates(members, features, settings)
    groups = connected_components(_verify_pairs(centre_pairs, features, settings))
    group_edges = _verify_pairs(
        _find_tile_candidates(members, groups, features, settings), features, settings
    )
    group_edges = group_edges.select("left_group", "right_group").toDF("left", "right")
    merged_groups = connected_components(group_edges)

    labelled = salted_join(
        sketches.select("doc_id", "n_shingles", "set_digest"),
        sets.select("set_digest", F.col("doc_id").alias("component_id")),
        ["set_digest"],
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    grouped = replace_with_roots(
        replace_with_roots(labelled, "component_id", groups),
        "component_id",
        merged_groups,
    )
    is_kept = F.col("doc_id") == F.col("component_id")
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or the smallest in its near-duplicate group."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, settings)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return documents.join(
        broadcast_keys_if_small(duplicate_ids), "doc_id", "left_anti"
    ).to(documents.schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    return non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )


def _bucket_members(sets: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the index entries that share a key, each with its bucket's centre."""
    # Each row explodes into many entries, so partitioning by file size would give too few tasks.
    repartitioned = sets.drop("set_digest").repartition(
        get_shuffle_partitions(sets.sparkSession), "doc_id"
    )
    entries = index.entries(repartitioned)
    # Varying the centres connects duplicates that gradually diverge. But among texts that only
    # share a passage, the shortest is the most similar to the rest, so every fourth probe picks it.
    size = F.when(F.col("probe") % 4 == 0, F.col("n_shingles")).otherwise(0)
    centre = F.min_by("doc_id", F.shiftleft(size, 32) + F.hash("key", "doc_id"))
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("members"), centre.alias("centre")
    )
    shared_buckets = checkpoint_to_parquet(
        buckets.filter(F.col("members") > 1).drop("members")
    )
    return salted_join(entries.drop("n_shingles"), shared_buckets, ["key"], "inner")


def _find_centre_candidates(
    members: DataFrame, features: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Pair each document with up to three candidate centres: nearest, lowest id and random."""
    pairs = (
        members.select("centre", "doc_id").toDF("left", "right").filter("left != right")
    )
    sketched = _join_both_sides(pairs.distinct(), features, "sketch")
    distance = symmetric_difference_lower_bound(
        F.col("left_sketch"), F.col("right_sketch")
    )
    candidates = sketched.filter(_is_candidate(settings)).withColumn(
        "distance", distance
    )
    centres = F.array(
        *(
            F.min_by("left", ordering)
            for ordering in ("distance", "left", F.hash("left", "right"))
        )
    )
    selected = candidates.groupBy("right").agg(F.array_distinct(centres).alias("picks"))
    return selected.select(F.explode("picks").alias("left"), "right")


def _find_tile_candidates(
    members: DataFrame,
    groups: DataFrame,
    features: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return each candidate pair that spans two different groups exactly once."""
    labelled = members.select("key", "probe", "doc_id", F.col("doc_id").alias("group"))
    block_members = _assign_blocks(
        replace_with_roots(labelled, "group", groups), settings.tile_rows
    )
    rows = _prune_low_overlap_documents(block_members, features, settings).join(
        features.select("doc_id", "sketch"), "doc_id"
    )

    def build_join_side(
        side: str, df: DataFrame, other_side: str, other_blocks: Column
    ) -> DataFrame:
        return df.select(
            "key",
            "probe",
            F.col("doc_id").alias(side),
            *[
                F.col(column).alias(f"{side}_{column}")
                for column in ("group", "sketch", "block")
            ],
            F.explode(other_blocks).alias(f"{other_side}_block"),
        )

    block = F.col("block")
    outer_blocks = F.col("outer_blocks")
    later_blocks = F.sequence(block, F.col("blocks") - 1)
    earlier_outer_blocks = F.sequence(F.lit(0), F.least(block, outer_blocks - 1))
    left = build_join_side(
        "left", rows.filter(block < outer_blocks), "right", later_blocks
    )
    right = build_join_side("right", rows, "left", earlier_outer_blocks)
    is_new_pair = (F.col("left_group") != F.col("right_group")) & (
        (F.col("left_block") < F.col("right_block")) | (F.col("left") < F.col("right"))
    )
    first_probe = settings.index.first_shared_probe(*_signature_columns())
    return (
        left.join(right, ["key", "probe", "left_block", "right_block"])
        .filter(
            F.when(is_new_pair & _is_candidate(settings), first_probe == F.col("probe"))
        )
        .select("left", "right", "left_group", "right_group")
    )


def _prune_low_overlap_documents(
    block_members: DataFrame, features: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop documents with too little overlap to match from buckets with multiple outer blocks."""
    is_oversized = F.col("outer_blocks") > 1
    oversized = block_members.filter(is_oversized).select(
        "key", "probe", "doc_id", "group"
    )
    if oversized.isEmpty():
        return block_members
    texts = features.join(
        broadcast_keys_if_small(oversized.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    low_overlap_ids = broadcast_keys_if_small(
        find_low_overlap_documents(texts, settings.shingle_words, settings.percent)
    )
    remaining = _assign_blocks(
        oversized.join(low_overlap_ids, "doc_id", "left_anti"), settings.tile_rows
    )
    return block_members.filter(~is_oversized).unionByName(remaining)


def _assign_blocks(labelled: DataFrame, tile_rows: int) -> DataFrame:
    """Hash members of multi-group buckets into blocks; the largest group gets the last blocks."""
    labelled = checkpoint_to_parquet(labelled)
    group_sizes = labelled.groupBy("key", "group").count().groupBy("key")
    largest_group = F.max(F.struct("count", "group")).alias("top")
    buckets = group_sizes.agg(F.sum("count").alias("size"), largest_group)
    outer_blocks = F.ceil((F.col("size") - F.col("top.count")) / tile_rows)
    mixed_buckets = buckets.filter(outer_blocks > 0).select(
        "key",
        F.col("top.group").alias("largest_group"),
        outer_blocks.alias("outer_blocks"),
        (outer_blocks + F.ceil(F.col("top.count") / tile_rows)).alias("blocks"),
    )
    doc_hash = F.xxhash64("doc_id")
    n_outer = F.col("outer_blocks")
    block = F.when(
        F.col("group") != F.col("largest_group"), F.pmod(doc_hash, n_outer)
    ).otherwise(n_outer + F.pmod(doc_hash, F.col("blocks") - n_outer))
    return checkpoint_to_parquet(
        salted_join(labelled, mixed_buckets, ["key"], "inner").withColumn(
            "block", block
        )
    )


def _is_candidate(settings: NearDuplicateSettings) -> Column:
    may_match = may_be_similar(
        F.col("left_sketch"), F.col("right_sketch"), settings.percent
    )
    return may_match & settings.index.within_radius(*_signature_columns())


def _signature_columns() -> tuple[Column, Column]:
    return F.col("left_sketch.signature"), F.col("right_sketch.signature")


def _verify_pairs(
    pairs: DataFrame, features: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    texts = F.col("left_text"), F.col("right_text")
    is_match = are_similar(*texts, settings.shingle_words, settings.percent)
    return (
        _join_both_sides(pairs, features, "text").filter(is_match).select(pairs.columns)
    )


def _join_both_sides(pairs: DataFrame, features: DataFrame, column: str) -> DataFrame:
    # Join the centres last: rows are wide by then, so AQE detects and splits a skewed partition.
    for side in ("right", "left"):
        pairs = pairs.join(
            features.select("doc_id", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs
