"""Deterministic splits and samples that depend only on the input and the seed.

``randomSplit`` and ``sampleBy`` results vary with cluster size. This module instead assigns each
row a key and derives all random values by hashing it. Duplicate rows are sampled independently,
recomputed partitions give the same results, and jobs that select different columns of the same
table get the same split.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.draws import uniform
from offermill.functions.measures import conversion_count, offer_count
from offermill.operators.joins import row_salt
from offermill.session import get_shuffle_partitions

# The team's sampling defaults: seed, training fraction and sampling fraction per label.
SEED = 2019
TRAIN_FRACTION = 0.7
SAMPLE_FRACTIONS = {0: 0.5, 1: 1.0}

ROW_KEY = "_row_key"
COPY_NUMBER = "_copy"
_COPIES_PER_BLOCK = 10_000


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, which must be at least 1.

    The count column is replaced by a 1-based ``COPY_NUMBER``. Copies are generated in blocks that
    are repartitioned first, so a count in the billions causes neither a huge array nor a straggler.
    """
    value_columns = [column for column in df.columns if column != times]
    block_size = F.greatest(F.ceil(F.sqrt(times)), F.lit(_COPIES_PER_BLOCK))
    block_start = F.col("_first")
    blocks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), times, block_size))
    )
    copy_numbers = F.sequence(block_start, F.least(block_start + block_size - 1, times))
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession), row_salt(blocks_df)
    )
    return repartitioned_df.select(
        *value_columns, F.explode(copy_numbers).alias(COPY_NUMBER)
    )


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a ``ROW_KEY`` that distinguishes even exact duplicates, unless one is already present.

    Rows read from Parquet are keyed by source file and row index, which requires no shuffle. Other
    rows have no stable position and are keyed by value.
    """
    if ROW_KEY in df.columns:
        return df
    try:
        metadata = df.metadataColumn("_metadata")
        # File names repeat across table partitions, so include the size to help distinguish files.
        key_fields = [
            metadata[field] for field in ("file_name", "file_size", "row_index")
        ]
        return df.withColumn(ROW_KEY, F.xxhash64(*key_fields))
    except AnalysisException:
        return with_value_keys(df)


def with_value_keys(df: DataFrame, times: str | None = None) -> DataFrame:
    """Key rows by their values and copy number, so sampling is stable across table rewrites.

    This requires a shuffle. The result can replace the unkeyed input to any function in this
    module. Pre-aggregated rows with a ``times`` count column are expanded and get the same keys.
    """
    value_columns = [column for column in df.columns if column != times]
    counts_df = df.groupBy(value_columns).agg(F.sum(times or F.lit(1)).alias("_copies"))
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    null_flags = [F.col(column).isNull() for column in value_columns]
    key = F.xxhash64(*value_columns, *null_flags, COPY_NUMBER)
    return repeat_rows(counts_df, "_copies").select(*value_columns, key.alias(ROW_KEY))


def is_training_row(train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return whether a keyed row is assigned to the training set rather than validation."""
    return uniform(F.col(ROW_KEY), seed, "split") < train_fraction


def in_balanced_sample(
    fractions: Mapping[int, float] = SAMPLE_FRACTIONS,
    seed: int = SEED,
    label_col: str = "conversion",
) -> Column:
    """Return whether a keyed row is in the stratified sample. Unlisted labels are excluded."""
    cases = [
        F.when(F.col(label_col) == label, fraction)
        for label, fraction in fractions.items()
    ]
    return uniform(F.col(ROW_KEY), seed, "balance") < F.coalesce(*cases, F.lit(0.0))


def fold_number(num_folds: int, seed: int = SEED) -> Column:
    """Return the 1-based cross-validation fold assigned to a keyed row."""
    return (uniform(F.col(ROW_KEY), seed, "fold") * num_folds).cast("int") + 1


def split_rows(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column that randomly assigns each row to 'train' or 'validation'."""
    split_label = _split_label(is_training_row(train_fraction, seed))
    return with_row_keys(df).select("*", split_label).drop(ROW_KEY)


def balance_classes(
    df: DataFrame,
    fractions: Mapping[int, float] = SAMPLE_FRACTIONS,
    seed: int = SEED,
    label_col: str = "conversion",
) -> DataFrame:
    """Add a ``kept`` flag marking a stratified sample with the given fraction of each label."""
    is_sampled = in_balanced_sample(fractions, seed, label_col).alias("kept")
    return with_row_keys(df).select("*", is_sampled).drop(ROW_KEY)


def is_training_customer(train_percent: int = 70, seed: int = SEED) -> Column:
    """Return whether a row's customer is in the training set, or null if the customer is null.

    The assignment is derived from the MD5 digest of ``<seed>:<customer>``, so it is reproducible in
    any system and does not change when new rows arrive.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100 < train_percent


def split_customers(
    history: DataFrame, train_percent: int = 70, seed: int = SEED
) -> DataFrame:
    """Assign each non-null customer to a split, with their ``offers`` and ``conversions``."""
    return (
        history.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(offer_count(), conversion_count())
        .select(
            "customer",
            _split_label(is_training_customer(train_percent, seed)),
            "offers",
            "conversions",
        )
    )


def _split_label(is_training: Column) -> Column:
    return F.when(is_training, "train").otherwise("validation").alias("side")
