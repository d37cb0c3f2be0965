"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession

from offermill.llm.exact_duplicates import drop_exact_duplicates
from offermill.llm.language import LanguageIdentifier
from offermill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from offermill.llm.near_duplicates import drop_near_duplicates
from offermill.llm.queries import SOURCE_WEIGHTS, tokenize_documents
from offermill.queries.inputs import load
from offermill.sources.workspace import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop documents it cannot identify."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute packed token ids for each row, plus digests of the ids and their text."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
