"""Tests for near-duplicate grouping against brute force, and for the invariants of each step."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from offermill.llm import near_duplicates
from offermill.llm.components import connected_components
from offermill.llm.hamming_index import HammingIndex
from offermill.llm.minhash import find_low_overlap_documents
from offermill.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from offermill.llm.queries import near_duplicate_documents
from offermill.session import create_small_dataframe
from tests.llm.corpus import documents, random_words, read_table_rows
from tests.support import assert_same_rows


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate near-threshold texts: edited copies, sliding windows and a shared prefix."""
    rng = random.Random(5)
    texts = []
    for length, num_copies in [(60, 40), (150, 60), (3_000, 6)]:
        original = random_words(rng, length)
        for _ in range(num_copies):
            variant = list(original)
            for word in random_words(rng, rng.randint(0, length // 30)):
                variant[rng.randrange(length)] = word
            texts.append(variant)
    word_sequence = random_words(rng, 400)
    shared_prefix = random_words(rng, 50)
    texts += [word_sequence[start : start + 100] for start in range(0, 300, 9)]
    texts += [shared_prefix + random_words(rng, rng.randint(4, 20)) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_groups_near_threshold_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicate_groups(
        documents(spark, texts), NearDuplicateSettings(tile_rows=7)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(dict(enumerate(texts)), 5))


def test_tiled_comparison_finds_all_edges_when_no_bucket_centre_matches(
    spark, monkeypatch
):
    original_bucket_members = near_duplicates._bucket_members

    def assign_nonexistent_centre(*args):
        return original_bucket_members(*args).withColumn(
            "centre", F.lit(-1).cast("long")
        )

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_nonexistent_centre)
    texts = make_near_duplicate_texts()[:100]
    result_df = find_near_duplicate_groups(
        documents(spark, texts), NearDuplicateSettings(tile_rows=5)
    )
    assert_same_rows(result_df, brute_force_near_duplicates(dict(enumerate(texts)), 5))


def test_edge_case_texts_and_threshold_boundary_match_brute_force(spark):
    words = random_words(random.Random(1), 200_000)
    long_text = " ".join(words)
    texts = [None, "", " \t", None, "Hi there", " hi\x0bTHERE\n", "hi"]
    texts += ["É a", "é a", "hi\xa0there"]
    texts += ["x " * 5, "x " * 50, "x " * 4, long_text, long_text + " end"]
    texts += [" ".join(words[:count]) for count in (84, 104)]
    texts += [" ".join(words[-count:]) for count in (83, 104)]
    result_df = find_near_duplicate_groups(
        documents(spark, texts).selectExpr("*", "1 AS n_shingles")
    )
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5)
    assert [row[2] for row in expected[-4:]] == [15, 15, 17, 18]
    assert_same_rows(result_df, expected)


def test_document_is_pruned_only_if_over_20_percent_of_shingles_are_unique(spark):
    rng = random.Random(3)
    shared_prefix = random_words(rng, 84)
    texts = [
        " ".join(shared_prefix + random_words(rng, num_unique))
        for num_unique in (0, 20, 21, 300)
    ]
    assert_same_rows(
        find_low_overlap_documents(documents(spark, [*texts, None]), 5, 80),
        [(2,), (3,)],
    )


def test_deduplication_preserves_columns_repeated_rows_and_null_ids(spark):
    rows = [("a", 2, "same"), ("b", 1, "same"), ("b", 1, "same"), ("c", None, "same")]
    docs_df = create_small_dataframe(
        spark, rows, "kept string, doc_id long, text string"
    )
    assert_same_rows(drop_near_duplicates(docs_df), rows[1:])
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("index", [HammingIndex(3), HammingIndex(2, 6, chunk_errors=2)])
def test_all_signatures_within_hamming_radius_share_a_key(spark, index):
    mismatch_positions = list(combinations(range(index.symbols), index.radius))
    rows = [
        (i, [int(p in positions) for p in range(index.symbols)])
        for i, positions in enumerate(mismatch_positions)
    ]
    schema = "doc_id long, signature array<int>"
    zero_keys_df = index.entries(
        create_small_dataframe(spark, [(-1, [0] * index.symbols)], schema)
    ).select("key")
    signatures_df = create_small_dataframe(spark, rows, schema)
    matches_df = (
        index.entries(signatures_df)
        .join(zero_keys_df, "key")
        .groupBy("doc_id")
        .agg(F.min("probe"))
    )
    first_probe = index.first_shared_probe(
        F.col("signature"), F.lit([0] * index.symbols)
    )
    assert_same_rows(matches_df, signatures_df.select("doc_id", first_probe))


def test_index_is_sized_for_similarity_threshold():
    for similarity in (0.5, 0.8, 1.0):
        assert (
            HammingIndex.for_similarity(similarity, 1e-4).miss_chance(similarity)
            <= 1e-4
        )
    with pytest.raises(ValueError, match="too low"):
        HammingIndex.for_similarity(0.1, 1e-4)


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(2).sample(range(1_000, 1_040), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(500))]
    edges += [(7, 7), (None, 3), (1, 500)]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "left long, right long")
    )
    expected = [(node, 0) for node in range(1, 501)] + [
        (n, 1_000) for n in range(1_001, 1_040)
    ]
    assert_same_rows(result_df, expected)


def test_query_matches_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    assert_same_rows(
        near_duplicate_documents(spark, medium_dir),
        brute_force_near_duplicates(texts, 4),
    )
