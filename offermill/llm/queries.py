"""Predefined queries that apply the operators to the corpus tables in a data directory.

Each query takes ``(spark, data_dir)``. Where the result can be expressed in SQL, a ``*_SQL``
constant holds the DuckDB reference query, and the tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.llm.bpe import BpeCodec, round_trip_texts
from offermill.llm.exact_duplicates import find_exact_duplicate_groups
from offermill.llm.language import LanguageIdentifier
from offermill.llm.main_text import extract_main_text
from offermill.llm.mixing import assign_cyclic_weights, plan_mix
from offermill.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicate_groups,
)
from offermill.llm.quality import (
    QualityRanker,
    classify_by_quantile,
    estimate_low_quality_fraction,
    build_preference_pairs,
)
from offermill.llm.top_k import quantize_embeddings, top_k_inner_products
from offermill.queries.inputs import load, table_path
from offermill.sources.workspace import checkpoint_to_parquet

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is ``held_out`` from training."""
    documents = load(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    predictions = LanguageIdentifier.fit(documents.filter(~is_held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(load(spark, data_dir, "documents")).drop("packed_ids")


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into ``packed_ids`` with digests. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    codec = BpeCodec(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return round_trip_texts(documents, codec).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. One of three label folds is ``held_out`` from training."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _fold_id(3) == 1
    train_labels = load(spark, data_dir, "labels").filter(~is_held_out)
    ranker = QualityRanker.fit(documents, build_preference_pairs(train_labels))
    ranked_df = checkpoint_to_parquet(
        ranker.rank(documents).select("doc_id", "strength")
    )
    predictions = classify_by_quantile(
        ranked_df, estimate_low_quality_fraction(ranked_df, train_labels)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize_embeddings(load(spark, data_dir, "embeddings"))
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents with four-word shingle similarity >= 80%."""
    settings = NearDuplicateSettings(shingle_words=4)
    return find_near_duplicate_groups(load(spark, data_dir, "documents"), settings)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept when deduplicating on whitespace-normalized text."""
    return find_exact_duplicate_groups(spark, table_path(data_dir, "documents")).drop(
        "locator"
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW equal AS (PARTITION BY normalised)"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling over 5, 2, 1."""
    documents = load(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
