"""Document quality classifier based on a Bradley-Terry ranking model.

The probability that one document is preferred to another is the sigmoid of the difference of their
strengths, where strength is a linear function of document-level features. Strengths are only
relative, so the classification threshold is set at a quantile of the corpus's strengths.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm.adam import minimise
from offermill.llm.texts import Words, shingle_hashes, utf8_bytes, with_text_columns
from offermill.operators.cumulative import cumulative_histogram
from offermill.session import create_small_dataframe

_WORD_BUCKETS = 256
_LENGTH_BUCKETS = 20
_REPETITION_NGRAM_SIZES = (1, 2, 4, 8)
_NUM_TEXT_METRICS = len(_REPETITION_NGRAM_SIZES) + 7
_NUM_FEATURES = _NUM_TEXT_METRICS + 256 + _LENGTH_BUCKETS + _WORD_BUCKETS

_TRAIN_STEPS = 600
_TRAIN_BATCH_SIZE = 512
_LEARNING_RATE = 0.1
# Features are not standardized: their natural scales keep rare bytes and words from dominating.
_WEIGHT_DECAY = 1e-5


def build_preference_pairs(
    labels: DataFrame,
    max_training_rows: int = 10_000,
    pairs_per_row: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Pair documents of ``quality`` 1 (``better_id``) with documents of quality 0 (``worse_id``).

    Pairs are drawn from a seeded sample of at most ``max_training_rows`` labeled rows, up to half
    from each class. Null and other labels are ignored. The result is empty if a class is missing.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]

    def sample_doc_ids(quality: int) -> np.ndarray:
        ids_df = labels.filter(F.col("quality") == quality).select("doc_id").dropna()
        return (
            ids_df.orderBy(*sort_keys)
            .limit(max_training_rows // 2)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    better_ids = sample_doc_ids(1)
    worse_ids = sample_doc_ids(0)
    num_pairs = (
        pairs_per_row * (len(better_ids) + len(worse_ids))
        if len(better_ids) and len(worse_ids)
        else 0
    )
    rng = np.random.default_rng(seed)
    pairs = zip(
        rng.choice(better_ids, num_pairs).tolist(),
        rng.choice(worse_ids, num_pairs).tolist(),
    )
    return create_small_dataframe(
        labels.sparkSession, list(pairs), "better_id long, worse_id long"
    )


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        preferences: DataFrame,
        max_training_pairs: int = 160_000,
        max_training_rows: int = 10_000,
        seed: int = 0,
    ) -> "QualityRanker":
        """Fit the ranker by minimizing logistic loss on pairwise feature differences.

        ``preferences`` references documents by ``better_id`` and ``worse_id``. Pairs are sampled in
        seeded order, up to ``max_training_pairs`` pairs or ``max_training_rows`` distinct documents.
        Pairs with a null or unknown id are ignored. If no pairs remain, all strengths are 0.
        """
        pairs = _collect_bounded_pairs(
            preferences, max_training_pairs, max_training_rows, seed
        )
        id_rows = [(doc_id,) for doc_id in np.unique(pairs).tolist()]
        ids_df = F.broadcast(
            create_small_dataframe(documents.sparkSession, id_rows, "doc_id long")
        )
        texts = documents.select("doc_id", "text").join(ids_df, "doc_id", "left_semi")
        features_df = with_text_columns(
            texts, "text", _extract_packed_features, "features binary"
        )
        table = (
            features_df.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        table = table.sort_by("doc_id")
        doc_ids = table["doc_id"].to_numpy()
        features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
        pair_indices = np.searchsorted(
            doc_ids, pairs[np.isin(pairs, doc_ids).all(axis=1)]
        )
        return cls(
            fit_bradley_terry(features.reshape(-1, _NUM_FEATURES), pair_indices, seed)
        )

    def rank(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``strength``, computed from ``text`` only. Null text is treated as empty."""
        predict_fn = partial(_predict_strengths, self.weights)
        return with_text_columns(documents, "text", predict_fn, "strength double")


def fit_bradley_terry(
    features: np.ndarray, pairs: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Fit Bradley-Terry weights from (better, worse) pairs of row indices into ``features``."""
    weights = np.zeros(features.shape[1], np.float32)
    rng = np.random.default_rng(seed)

    def compute_gradients() -> list[np.ndarray]:
        better_idx, worse_idx = rng.choice(pairs, _TRAIN_BATCH_SIZE).T
        feature_diffs = features[better_idx] - features[worse_idx]
        misrank_probs = (1 - np.tanh(feature_diffs @ weights / 2)) / 2
        return [
            _WEIGHT_DECAY * weights - misrank_probs @ feature_diffs / _TRAIN_BATCH_SIZE
        ]

    if len(pairs):
        minimise([weights], compute_gradients, _TRAIN_STEPS, _LEARNING_RATE)
    return weights


def estimate_low_quality_fraction(ranked_df: DataFrame, labels: DataFrame) -> float:
    """Estimate the low-quality fraction of the ranked corpus from all of its labeled documents.

    Labeled documents may not be representative, so their fraction of ``quality`` 0 only sets a
    strength threshold, which is then applied to the whole corpus. Returns 0 if there are no labels.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    labeled_df = ranked_df.select("doc_id", "strength").join(valid_labels, "doc_id")
    negative_fraction = labeled_df.agg(F.avg(1 - F.col("quality"))).first()[0]
    if not negative_fraction:
        return 0.0
    is_below_threshold = F.col("strength") < strength_quantile(
        labeled_df, negative_fraction
    )
    return ranked_df.agg(F.avg(is_below_threshold.cast("int"))).first()[0]


def strength_quantile(ranked_df: DataFrame, fraction: float) -> float:
    """Return the exact midpoint in strength between the lowest ``fraction`` of rows and the rest.

    Ties that span the cutoff go to the upper group. If either group is empty, the result lies just
    outside the other's range. Returns 0 for empty input.
    """
    weighted_df = ranked_df.select("strength", F.lit(1).alias("rows"))
    in_lower_group = F.col("rows_through") <= F.round(F.col("rows_total") * fraction)
    max_below = F.max(F.when(in_lower_group, F.col("strength")))
    min_above = F.min(F.when(~in_lower_group, F.col("strength")))
    midpoint = F.coalesce(
        (max_below + min_above) / 2, max_below + 1, min_above - 1, F.lit(0.0)
    )
    return (
        cumulative_histogram(weighted_df, [], "strength", ["rows"])
        .agg(midpoint)
        .first()[0]
    )


def classify_by_quantile(ranked_df: DataFrame, fraction: float) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, predicting 0 for the lowest ``fraction`` of rows.

    The score is the probability of being preferred to a document exactly at the quantile, so scores
    of 0.5 or more are predicted 1. ``ranked_df`` is read twice, so materialize it first.
    """
    score = (
        1 + F.tanh((F.col("strength") - strength_quantile(ranked_df, fraction)) / 2)
    ) / 2
    return ranked_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return each text's repetition and layout metrics, then byte, word-length and word histograms.

    Histograms hold the square roots of relative frequencies. A text with no words gets all zeros.
    """
    content, offsets = utf8_bytes(texts)
    words = Words.of(texts)
    length_buckets = words.lengths.clip(max=_LENGTH_BUCKETS) - 1
    word_buckets = (words.hashes % _WORD_BUCKETS).astype(np.intp)
    features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, word_range in enumerate(words.ranges):
        if num_words := word_range.stop - word_range.start:
            text = content[offsets[row] : offsets[row + 1]]
            histograms = [
                np.bincount(text, minlength=256) / len(text),
                np.bincount(length_buckets[word_range], minlength=_LENGTH_BUCKETS)
                / num_words,
                np.bincount(word_buckets[word_range], minlength=_WORD_BUCKETS)
                / num_words,
            ]
            features[row, :_NUM_TEXT_METRICS] = _compute_text_metrics(
                text.tobytes(), words.hashes[word_range]
            )
            features[row, _NUM_TEXT_METRICS:] = np.sqrt(np.concatenate(histograms))
    return features


def _compute_text_metrics(text: bytes, word_hashes: np.ndarray) -> list[float]:
    num_words = len(word_hashes)
    lines = [line for line in text.splitlines() if line]
    duplicate_ngram_fractions = [
        1
        - len(shingle_hashes(word_hashes, ngram_size))
        / max(num_words - ngram_size + 1, 1)
        for ngram_size in _REPETITION_NGRAM_SIZES
    ]
    return [
        *duplicate_ngram_fractions,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.?!"' for line in lines) / len(lines),
        sum(len(line) < 30 for line in lines) / len(lines),
        min(len(lines) / num_words, 1),
        num_words**-0.5,
        1 / (1 + num_words / 100),
    ]


def _predict_strengths(weights: np.ndarray, texts: pa.StringArray) -> list[np.ndarray]:
    # Avoid a matrix product, whose rounding can depend on a row's position in the slice.
    return [(extract_text_features(texts) * weights.astype(np.float64)).sum(axis=1)]


def _extract_packed_features(texts: pa.StringArray) -> list[list[bytes]]:
    return [[row.tobytes() for row in extract_text_features(texts)]]


def _collect_bounded_pairs(
    preferences: DataFrame, max_pairs: int, max_docs: int, seed: int
) -> np.ndarray:
    id_columns = ["better_id", "worse_id"]
    sort_keys = [F.xxhash64(F.lit(seed), *id_columns), *id_columns]
    table = (
        preferences.select(*id_columns)
        .dropna()
        .orderBy(*sort_keys)
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.column_stack([table[column].to_numpy() for column in id_columns])
    first_pair_indices = np.sort(np.unique(pairs, return_index=True)[1]) // 2
    return (
        pairs[: first_pair_indices[max_docs]]
        if len(first_pair_indices) > max_docs
        else pairs
    )
