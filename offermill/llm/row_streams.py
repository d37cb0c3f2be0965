"""Stream the rows of a partition through a Python generator with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offermill.llm.texts import SLICE_BYTES, limit_arrow_batches

_ROWS_PER_READ = 256
# Estimated size of a row, excluding its string and binary values.
_ROW_OVERHEAD = 32


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of row tuples, preserving order."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_READ)
            for row in zip(*batch.slice(start, _ROWS_PER_READ).to_pydict().values())
        )
        for output_rows in batch_rows_by_size(transform(input_rows), SLICE_BYTES):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def batch_rows_by_size(rows: Iterable[tuple], target_size: int) -> Iterator[list]:
    """Batch consecutive rows, flushing once a batch reaches ``target_size`` characters or bytes."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
