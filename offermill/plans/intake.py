"""Validated streaming ingestion: every input line is stored, quarantined or counted as blank."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from offermill.functions.measures import conversion_count, total_spend
from offermill.functions.parsing import is_blank
from offermill.operators.feeds import FeedError
from offermill.operators.layout import BAD_NUMBER, FIELD_COUNT, check_fields
from offermill.schemas import CURATED_SCHEMA
from offermill.sources import folders
from offermill.sources.tables import registered_location
from offermill.sources.workspace import checkpoint_to_parquet
from offermill.streaming.sinks import Target, publish_changes

ROWS = "rows"
QUARANTINE = "quarantine"
LEDGER = "ledger"

_FIELDS = {
    ROWS: CURATED_SCHEMA.fields,
    QUARANTINE: [
        StructField(name, StringType())
        for name in ("reason", "bad_column", "line_text")
    ],
    LEDGER: [StructField(name, LongType()) for name in ("lines_read", "blank_lines")],
}
_SCHEMAS = {
    table: StructType([StructField("file_name", StringType()), *fields])
    for table, fields in _FIELDS.items()
}


@dataclass(frozen=True)
class ValidatedIngestion:
    """Ingestion into three tables under the target path: typed rows, rejects and line counts.

    Each micro-batch commits one folder to each table by rename. A batch retried after a failure
    skips the tables that already have its folder, so no line is lost or duplicated.
    """

    target: Target

    def start(self, lines: DataFrame, name: str, sep: str = ",") -> StreamingQuery:
        """Validate a ``line_stream`` of headerless files and write valid rows to table ``name``."""
        spark = lines.sparkSession
        path = folders.qualify_path(spark, folders.create(spark, self._path(ROWS)))
        if not spark.catalog.tableExists(name):
            schema = _SCHEMAS[ROWS]
            spark.catalog.createTable(
                name, path, "parquet", schema, recursiveFileLookup="true"
            )
        elif registered_location(spark, name) != path:
            raise ValueError(f"{name} names a table that is not at {path}")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(batch_df, batch_id)
            spark.catalog.refreshTable(name)

        return publish_changes(
            check_fields(lines, CURATED_SCHEMA, sep), self.target, write_batch
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the current contents of ``ROWS``, ``QUARANTINE`` or ``LEDGER``."""
        path = folders.create(spark, self._path(table))
        return spark.read.schema(_SCHEMAS[table]).parquet(
            path, recursiveFileLookup=True
        )

    def account(self, spark: SparkSession) -> DataFrame:
        """Count each file's lines by outcome. Raise unless they reconcile with the lines read."""
        stored = self.read(spark, ROWS).withColumn("accepted", F.lit(1))
        for table in (QUARANTINE, LEDGER):
            stored = stored.unionByName(
                self.read(spark, table), allowMissingColumns=True
            )
        line_counts = {
            "blank_lines": F.sum("blank_lines"),
            "wrong_width_lines": F.count_if(F.col("reason") == FIELD_COUNT),
            "bad_number_lines": F.count_if(F.col("reason") == BAD_NUMBER),
            "accepted_rows": F.count("accepted"),
        }
        is_reconciled = sum(line_counts.values()).eqNullSafe(
            F.zeroifnull(F.sum("lines_read"))
        )
        aggs = [
            expr.alias(name)
            for name, expr in (line_counts | {"adds_up": is_reconciled}).items()
        ]
        file_stats = checkpoint_to_parquet(
            stored.groupBy("file_name").agg(*aggs, conversion_count(), total_spend())
        )
        if mismatch := file_stats.filter(~F.col("adds_up")).first():
            raise FeedError(
                f"the stored lines of {mismatch.file_name} differ from those read"
            )
        return file_stats.drop("adds_up")

    def _path(self, table: str) -> str:
        return f"{self.target.path}/{table}"

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        blank = is_blank(F.col("line_text"))
        tables = {
            ROWS: batch_df.filter(F.col("reason").isNull()).select(
                "file_name", "record.*"
            ),
            QUARANTINE: batch_df.filter(F.col("reason").isNotNull() & ~blank).drop(
                "record"
            ),
            LEDGER: batch_df.groupBy("file_name").agg(
                F.count("*").alias("lines_read"), F.count_if(blank).alias("blank_lines")
            ),
        }
        staging_prefix = self._path(f"_incoming/{uuid.uuid4().hex}")
        try:
            batch_df.persist()
            for table, df in tables.items():
                if not folders.exists(
                    spark, final_path := f"{self._path(table)}/{batch_id:09d}"
                ):
                    df.write.parquet(f"{staging_prefix}-{table}")
                    folders.move(spark, f"{staging_prefix}-{table}", final_path)
        finally:
            batch_df.unpersist()
