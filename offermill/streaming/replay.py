"""Replay a static table as a stream, to backfill a live table or test a streaming job."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermill.sources import folders
from offermill.streaming.sinks import await_termination
from offermill.streaming.sources import parquet_stream

_DELIVERY_BATCH = "drop"
_DEFAULT_DELIVERY_COUNT = 2


class Replay:
    """Stages a table's rows as files and moves them into a watched folder one delivery at a time.

    Rows are not modified. Without a ``delivery`` column, rows are split evenly across deliveries.
    """

    def __init__(self, df: DataFrame, folder: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._held = f"{folder}/held"
        self._inbox = folders.create(self._spark, f"{folder}/inbox")
        if "delivery" in df.columns:
            delivery_col = F.col("delivery")
        else:
            delivery_col = F.pmod(
                F.monotonically_increasing_id(), F.lit(_DEFAULT_DELIVERY_COUNT)
            )
        df.withColumn(_DELIVERY_BATCH, delivery_col).write.partitionBy(
            _DELIVERY_BATCH
        ).parquet(self._held)
        partitions = folders.names_in(self._spark, self._held, f"{_DELIVERY_BATCH}=*")
        self._waiting = sorted(
            int(name.removeprefix(f"{_DELIVERY_BATCH}=")) for name in partitions
        )
        if not self._waiting:
            # Without a file no trigger fires, and a summary would never be published.
            df.write.parquet(f"{self._inbox}/empty")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        return parquet_stream(self._spark, self._inbox, self._schema)

    def deliveries(self) -> Iterator[int]:
        """Move each pending delivery to the inbox and then yield its ID, in ascending order."""
        while self._waiting:
            delivery_id = self._waiting.pop(0)
            folders.move(
                self._spark,
                f"{self._held}/{_DELIVERY_BATCH}={delivery_id}",
                f"{self._inbox}/{delivery_id}",
            )
            yield delivery_id

    def lots(self, num_batches: int) -> Iterator[None]:
        """Move pending deliveries to the inbox in ``num_batches`` batches, yielding after each."""
        pending_deliveries = self.deliveries()
        for remaining_batches in range(num_batches, 0, -1):
            for _ in range(math.ceil(len(self._waiting) / remaining_batches)):
                next(pending_deliveries)
            yield

    def run(self, start: Callable[[DataFrame], StreamingQuery], lots: int = 2) -> None:
        """After each batch of deliveries, run the query from its checkpoint to completion."""
        for _ in self.lots(lots):
            await_termination(start(self.stream()))
