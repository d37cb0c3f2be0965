"""Apply vectorized Python functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Added to each row's text size so that a slice of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 512
# The golden ratio as a 64-bit fraction: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_text_columns(
    df: DataFrame,
    text_column: str,
    compute_fn: Callable[[pa.StringArray], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of complete texts.

    Nulls are passed as empty strings, and invalid UTF-8 as U+FFFD. Only the text leaves the JVM and
    there is no shuffle. Output columns replace input columns of the same name; others pass through.
    """
    limit_arrow_batches(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.record_batch(
                    list(compute_fn(texts)), schema=arrow_schema
                ).to_struct_array()
        # Python workers are reused, and this one may sit idle while others need the memory.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    text_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    temp_column = _unique_column_name(df, "computed")
    return (
        df.withColumn(
            temp_column, text_udf(F.make_valid_utf8(F.col(text_column).cast("string")))
        )
        .withColumns({name: F.col(temp_column)[name] for name in result_type.names})
        .drop(temp_column)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    The JVM and each Python worker keep several off-heap buffers as large as their largest batch.
    The setting must remain in place because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def _unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield slices of about ``SLICE_BYTES`` without splitting a text. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    target_size = sizes.sum() // max(round(sizes.sum() / SLICE_BYTES), 1) + 1
    for start, end in iter_batch_bounds(sizes, target_size):
        yield texts[start:end].fill_null("").cast(pa.string())


def iter_batch_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of batches exceeding ``target_size`` by at most their last item."""
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, (offsets - offsets[0]).astype(np.int64)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


@dataclass(frozen=True)
class Words:
    """64-bit hashes and byte lengths of ASCII-lowercased words, with each text's index range."""

    hashes: np.ndarray
    lengths: np.ndarray
    ranges: list[slice]

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts on ASCII whitespace, hashing each distinct word once."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.values.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        lengths = pc.binary_length(tokens.values).to_numpy()
        # Leading or trailing whitespace produces an empty token.
        nonempty_idx = np.flatnonzero(lengths)
        bounds = np.searchsorted(nonempty_idx, tokens.offsets.to_numpy()).tolist()
        ranges = [slice(*pair) for pair in pairwise(bounds)]
        return cls(
            hashes[encoded.indices.to_numpy()[nonempty_idx]],
            lengths[nonempty_idx],
            ranges,
        )


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. Fewer than ``shingle_size`` words form one shingle."""
    shingle_size = min(shingle_size, len(word_hashes))
    num_shingles = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes += word_hashes[offset : offset + num_shingles]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
