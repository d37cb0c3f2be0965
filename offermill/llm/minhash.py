"""MinHash sketches and exact Jaccard similarity over the shingle sets of whole texts."""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm.texts import Words, shingle_hashes, with_text_columns

_SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature array<short>, parity array<long>"
)
_PARITY_WORDS = 32
_SHINGLES_PER_BATCH = 1_024


def with_sketches(
    documents: DataFrame, shingle_words: int, symbols: int, seed: int
) -> DataFrame:
    """Add sketch columns that summarize the shingle set of each ``text``.

    ``n_shingles`` is the set's size and ``set_digest`` its fingerprint. ``signature`` keeps 16 bits
    of each of ``symbols`` MinHash values. ``parity`` has one bit per hash bucket, set when the
    bucket holds an odd number of shingles. The last three columns are null for an empty set.
    """
    sketch_fn = partial(_compute_sketches, shingle_words, symbols, seed)
    return with_text_columns(documents, "text", sketch_fn, _SKETCH_SCHEMA)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Count the differing parity bits, a lower bound on the size of the symmetric difference."""
    xor_words = (
        left["parity"][i].bitwiseXOR(right["parity"][i]) for i in range(_PARITY_WORDS)
    )
    return reduce(add, map(F.bit_count, xor_words))


def may_be_similar(left: Column, right: Column, threshold_pct: int) -> Column:
    """Return false only if the sketches prove the Jaccard similarity is below ``threshold_pct``."""
    sizes = left["n_shingles"], right["n_shingles"]
    return (100 * F.least(*sizes) >= threshold_pct * F.greatest(*sizes)) & (
        (100 + threshold_pct) * symmetric_difference_lower_bound(left, right)
        <= (100 - threshold_pct) * add(*sizes)
    )


def are_similar(
    left_text: Column, right_text: Column, shingle_words: int, threshold_pct: int
) -> Column:
    """Return whether the Jaccard similarity of the unhashed shingles reaches ``threshold_pct``."""

    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        previous_left = None
        left_shingles = set()
        for left, right in zip(left_texts, right_texts):
            if left != previous_left:
                previous_left = left
                left_shingles = _build_shingle_set(left.as_py(), shingle_words)
            right_shingles = _build_shingle_set(right.as_py(), shingle_words)
            n_intersection = len(left_shingles & right_shingles)
            n_union = len(left_shingles) + len(right_shingles) - n_intersection
            results.append(
                n_intersection > 0 and 100 * n_intersection >= threshold_pct * n_union
            )
        return pa.array(results, pa.bool_())

    return F.arrow_udf(compare, "boolean")(
        left_text.cast("binary"), right_text.cast("binary")
    )


def find_low_overlap_documents(
    documents: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return each ``doc_id`` with under ``threshold_pct`` percent of its shingles in other texts.

    Such a text cannot be similar to any other. This needs only a count per shingle, not a self-join.
    """

    def hash_shingles(texts: pa.StringArray) -> list[list[np.ndarray]]:
        return [
            [
                shingles.view(np.int64)
                for shingles in _hash_shingle_sets(texts, shingle_words)
            ]
        ]

    shingle_sets = with_text_columns(
        documents, "text", hash_shingles, "shingles array<long>"
    )
    shingles = shingle_sets.select(
        "doc_id", F.size("shingles").alias("size"), "shingles"
    )
    first_doc_aggs = [F.first(name).alias(name) for name in ("doc_id", "size")]
    return (
        shingles.withColumn("shingles", F.explode("shingles"))
        .groupBy("shingles")
        .agg(F.count("*").alias("texts"), *first_doc_aggs)
        .filter(F.col("texts") == 1)
        .groupBy("doc_id", "size")
        .count()
        .filter(
            100 * (F.col("size") - F.col("count"))
            < threshold_pct * F.col("size").cast("long")
        )
        .select("doc_id")
    )


def _hash_shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> Iterator[np.ndarray]:
    words = Words.of(texts)
    return (
        shingle_hashes(words.hashes[doc_range], shingle_words)
        for doc_range in words.ranges
    )


def _build_shingle_set(
    text: bytes | None, shingle_words: int
) -> set[tuple[bytes, ...]]:
    words = (text or b"").lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


def _compute_sketches(
    shingle_words: int, symbols: int, seed: int, texts: pa.StringArray
) -> list[tuple]:
    # Multiplying by an odd number permutes the 32-bit hashes.
    permutations = (
        np.random.default_rng(seed).integers(2**32, size=(symbols, 1), dtype="u4") | 1
    )
    shingle_sets = _hash_shingle_sets(texts, shingle_words)
    return list(
        zip(*(_compute_sketch(shingles, permutations) for shingles in shingle_sets))
    )


def _compute_sketch(shingles: np.ndarray, permutations: np.ndarray) -> tuple:
    if not len(shingles):
        return 0, None, None, None
    hashes32 = shingles.astype(np.uint32)
    starts = range(0, len(hashes32), _SHINGLES_PER_BATCH)
    batch_mins = (
        (permutations * hashes32[i : i + _SHINGLES_PER_BATCH]).min(axis=1)
        for i in starts
    )
    n_buckets = 64 * _PARITY_WORDS
    bucket_counts = np.bincount(
        ((shingles >> 32) % n_buckets).astype(np.intp), minlength=n_buckets
    )
    return (
        len(shingles),
        hashlib.sha256(shingles).digest()[:16],
        reduce(np.minimum, batch_mins).astype(np.int16),
        np.packbits(bucket_counts.astype(np.uint8) & 1).view(np.int64),
    )
