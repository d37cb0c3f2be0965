"""Exact deduplication as a stateful stream over a folder of Parquet files.

For every digest seen, the RocksDB state store keeps the id and locator (file and row index) of its
first document. The state never expires and holds no text. A later document with a known digest is
a *candidate* duplicate: both texts are fetched by locator and compared byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offermill.llm.selection import broadcast_keys_if_small
from offermill.operators.joins import equi_join, salted_join
from offermill.sources import folders
from offermill.sources.workspace import (
    checkpoint_to_parquet,
    scratch_folder,
    short_lived,
)
from offermill.streaming.sinks import Target, publish_changes, await_termination
from offermill.streaming.sources import parquet_stream

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_DECISIONS_SCHEMA = (
    "doc_id long, locator struct<file: string, row: long>, text_sha256 string, first_id long, "
    "colliding_text string"
)


@dataclass(frozen=True)
class DuplicateIndex:
    """Deduplicates the files in ``source``, keeping state and decisions in ``folder``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null counts as
    empty. Files must stay in place, because locators point into them. Results are exact for any
    ``digest_bytes``; shorter digests reduce the state size but cause more hash collisions.
    """

    source: str
    folder: str
    digest_bytes: int = 32

    def start(self, spark: SparkSession, interval: str | None = None) -> StreamingQuery:
        """Start a query over the unprocessed files; with an ``interval``, keep polling for more."""
        documents = parquet_stream(
            spark, self.source, StructType.fromDDL(_DOCUMENTS_SCHEMA)
        )
        # Both branches below reuse this shuffle of narrow rows, so each text is hashed only once.
        hashed = documents.select(
            F.struct("doc_id", _row_locator(documents)).alias("document"),
            F.sha2(_normalize_whitespace(), 256).alias("text_sha256"),
        ).repartition("document")
        # Order by micro-batch timestamp first, so that a later document never replaces the first.
        earliest = F.min(F.struct("arrived_at", "document"))["document"]
        timestamped = hashed.withColumn("arrived_at", F.current_timestamp())
        state = timestamped.groupBy(self._digest()).agg(earliest.alias("first"))
        combined = state.unionByName(
            hashed.select("*", self._digest()), allowMissingColumns=True
        )
        target = Target.under(self.folder, interval)

        def write_decisions(batch_df: DataFrame, _batch_id: int) -> None:
            with short_lived(spark):
                self._decided(batch_df).write.mode("append").parquet(target.path)

        return publish_changes(combined, target, write_decisions)

    def decisions(self, spark: SparkSession) -> DataFrame:
        """Return each processed document with ``first_id``, the first document with its digest.

        ``colliding_text`` is null unless the two texts differ, which indicates a hash collision.
        """
        path = folders.create(spark, Target.under(self.folder).path)
        # Deduplicate, because a micro-batch retried after a failure appends the same rows again.
        return spark.read.schema(_DECISIONS_SCHEMA).parquet(path).distinct()

    def groups(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, digest and locator per row.

        Each group of duplicates keeps the row with the smallest id seen so far, regardless of
        arrival order. Null ids sort last, and ties on id are broken by locator.
        """
        decisions = checkpoint_to_parquet(
            self.decisions(spark).select("*", self._digest())
        )
        keys = ["digest", "colliding_text"]
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "locator")
        groups = decisions.groupBy(*keys).agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        return salted_join(decisions, groups, keys, "inner", nulls_match=True).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "text_sha256",
            "locator",
        )

    def _digest(self) -> Column:
        return F.unhex(F.substring("text_sha256", 1, 2 * self.digest_bytes)).alias(
            "digest"
        )

    def _decided(self, batch_df: DataFrame) -> DataFrame:
        """Join a micro-batch's documents to the state by digest and verify candidate duplicates."""
        batch_df = checkpoint_to_parquet(batch_df)
        new_documents = batch_df.filter(F.col("document").isNotNull()).drop("first")
        first_seen = batch_df.filter(F.col("document").isNull()).select(
            "digest", "first"
        )
        matched = checkpoint_to_parquet(
            salted_join(new_documents, first_seen, ["digest"]).select(
                "document.*",
                "text_sha256",
                F.col("first.doc_id").alias("first_id"),
                F.col("first.locator").alias("first_locator"),
            )
        )
        is_first = F.col("locator") == F.col("first_locator")
        verified = self._verified(matched.filter(~is_first))
        decisions = matched.filter(is_first).unionByName(
            verified, allowMissingColumns=True
        )
        return decisions.drop("first_locator")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        locators = candidates.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        )
        texts = self._fetch(locators.distinct())
        text_pairs = salted_join(
            candidates.join(texts, "locator", "left"),
            texts.toDF("first_locator", "first_text"),
            ["first_locator"],
        )
        is_equal = F.col("text").cast("binary") == F.col("first_text").cast("binary")
        colliding = F.when(
            is_equal.isNull(), F.raise_error("a file that was read before is gone")
        )
        colliding = colliding.when(~is_equal, F.col("text"))
        return text_pairs.withColumn("colliding_text", colliding).drop(
            "text", "first_text"
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the normalized texts at the given locators, opening only the referenced files."""
        locators = broadcast_keys_if_small(locators)
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        reader = locators.sparkSession.read.schema(_DOCUMENTS_SCHEMA)
        documents = reader.parquet(self.source, recursiveFileLookup=True)
        texts = documents.select(_row_locator(documents), "text")
        matched = texts.filter(F.col("locator.file").isin(files)).join(
            locators, "locator", "semi"
        )
        return checkpoint_to_parquet(
            matched.select("locator", _normalize_whitespace().alias("text"))
        )


def find_exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Index the Parquet files in ``source`` from scratch and return ``DuplicateIndex.groups``."""
    index = DuplicateIndex(source, scratch_folder(spark))
    await_termination(index.start(spark))
    return index.groups(spark)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one unchanged row per distinct text. The input is staged in Parquet to get locators."""
    spark = documents.sparkSession
    result_dir = scratch_folder(spark)
    with short_lived(spark):
        staging_path = f"{scratch_folder(spark)}/documents"
        documents.write.parquet(staging_path)
        groups = checkpoint_to_parquet(
            find_exact_duplicate_groups(spark, staging_path).select(
                "doc_id", "kept", "locator"
            )
        )
        dropped_ids = checkpoint_to_parquet(
            groups.filter("NOT kept").select("doc_id").distinct(),
            f"{result_dir}/dropped",
        )
        # When a kept row shares its id with a dropped row, only the locator distinguishes them.
        id_conflicts = equi_join(
            groups.filter("kept"), dropped_ids, ["doc_id"], "semi", nulls_match=True
        )
        staged = spark.read.schema(documents.schema).parquet(staging_path)
        with_locators = staged.select(
            _row_locator(staged), F.struct("*").alias("document")
        )
        restored = with_locators.join(
            broadcast_keys_if_small(id_conflicts.select("locator")), "locator", "semi"
        )
        restored = checkpoint_to_parquet(
            restored.select("document.*"), f"{result_dir}/spared"
        )
    keyed = documents.select("doc_id", F.struct("*").alias("document"))
    deduplicated = equi_join(
        keyed,
        broadcast_keys_if_small(dropped_ids),
        ["doc_id"],
        "anti",
        nulls_match=True,
    )
    return deduplicated.select("document.*").union(restored)


def _normalize_whitespace() -> Column:
    """Collapse each whitespace run in ``text`` to one space. The pattern skips single spaces."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
    )


def _row_locator(scan: DataFrame) -> Column:
    """Return a row's file path and index. The URI scheme is stripped, as it varies by reader."""
    metadata = scan.metadataColumn("_metadata")
    file = F.regexp_replace(metadata["file_path"], r"^[\w+.-]+:/+", "")
    return F.struct(file.alias("file"), metadata["row_index"].alias("row")).alias(
        "locator"
    )
