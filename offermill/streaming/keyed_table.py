"""A merge-on-read table with one current row per key, for streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offermill.sources import folders
from offermill.sources.tables import (
    CHANGES_SUFFIX,
    TableWriter,
    read_table,
    list_versions,
)

_MAX_CHANGE_SETS = 100


class KeyedTable:
    """A table that keeps the latest upserted row per ``keys``, as determined by ``order``.

    Rewriting a large table on every trigger would cause heavy write amplification. Instead, an
    upsert appends a change set to the current version, and ``read_table`` merges it on read.
    Change sets are compacted into a new version when they exceed ``rewrite_share`` of the table's
    size or become too numerous to list quickly. Each version is a full snapshot.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        rewrite_share: float = 0.1,
    ):
        self.path = path
        self.keys = keys
        self.order = order
        self.rewrite_share = rewrite_share
        self._whole = TableWriter(path)
        self._changes: TableWriter | None = None
        self._whole_bytes = 0
        self._change_bytes: list[int] = []

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing keys for which ``df`` has a later row.

        ``df`` must have at most one row per key. The operation is idempotent.
        """
        spark = df.sparkSession
        if self._changes is None or not self._whole.is_up_to_date(spark):
            self._whole.catch_up(spark)
            current_version = next(list_versions(spark, self.path), None)
            self._build_on(spark, current_version or self._whole.write(df))
            if current_version is None:
                return
        change_set_path = self._changes.write(df, keys=self.keys, order=self.order)
        self._change_bytes.append(folders.size_in_bytes(spark, change_set_path))
        exceeds_size_limit = (
            sum(self._change_bytes) > self.rewrite_share * self._whole_bytes
        )
        if exceeds_size_limit or len(self._change_bytes) >= _MAX_CHANGE_SETS:
            self._build_on(spark, self._whole.write(read_table(spark, self._version)))

    def _build_on(self, spark: SparkSession, version_path: str) -> None:
        self._version, self._changes = version_path, TableWriter(
            f"{version_path}/{CHANGES_SUFFIX}"
        )
        change_sets = list_versions(spark, self._changes.path)
        self._change_bytes = [
            folders.size_in_bytes(spark, folder) for folder in change_sets
        ]
        self._whole_bytes = folders.size_in_bytes(spark, version_path) - sum(
            self._change_bytes
        )
