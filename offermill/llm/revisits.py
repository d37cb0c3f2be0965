"""Resolve WARC "not modified" revisit records to their original responses.

A revisit record has no payload. It resolves to the latest earlier full response for the same
canonical URL, provided that their validators match. Headers are updated according to RFC 9111.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.llm.urls import canonical_url
from offermill.operators.joins import equi_join, find_hot_keys
from offermill.sources.workspace import checkpoint_to_parquet

# A 304 must not replace hop-by-hop headers or headers that describe the stored payload.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_archives``.

    A revisit's original is the latest strictly earlier, non-truncated response with status 200.
    Ties go to the last by archive and offset. ``resolution`` is one of:

    - ``resolved``: ``headers`` holds the merged headers and ``payload`` comes from the original.
    - ``no_earlier_response``: no original was found, or the revisit has no URL or date.
    - ``validator_mismatch``: payload digest, referenced record or ETag (else Last-Modified) differs.
    - ``no_validator``: none of these is present on both records, so the payload cannot be verified.

    Only resolved rows have headers and a payload. Records are deduplicated by archive and offset.
    Other records and columns are ignored. ``records`` is read twice so that payloads are shuffled
    only once and never checkpointed.
    """
    revisits = checkpoint_to_parquet(_as_of_join_responses(_build_timeline(records)))
    joined_df = _join_originals(revisits, records.filter(_is_full_response()))
    revisit = F.col("revisit")
    original = F.col("original")
    is_resolved = F.col("resolution") == "resolved"
    merged_headers = _merge_headers(original["headers"], revisit["headers"])
    return joined_df.withColumn(
        "resolution", _classify_revisit(revisit, original)
    ).select(
        "place.archive",
        "place.offset",
        "revisit.record_id",
        "revisit.url",
        "canonical_url",
        "captured_at",
        "resolution",
        original["record_id"].alias("original_id"),
        original["captured_at"].alias("original_captured_at"),
        F.when(is_resolved, merged_headers).alias("headers"),
        F.when(is_resolved, original["payload"]).alias("payload"),
    )


def _is_full_response() -> Column:
    is_complete = (F.col("status") == 200) & F.col("truncated").isNull()
    has_url_and_timestamp = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    return (F.col("record_type") == "response") & is_complete & has_url_and_timestamp


def _record_locator() -> Column:
    return F.struct("archive", "offset")


def _record_details(*extra_columns: str) -> Column:
    headers = F.coalesce("headers", F.array()).alias("headers")
    return F.struct("record_id", "payload_digest", headers, *extra_columns)


def _build_timeline(records: DataFrame) -> DataFrame:
    """Select revisits with their details, and full responses with only URL, time and locator."""
    is_not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("status") == 304
    )
    is_revisit = (F.col("record_type") == "revisit") & is_not_modified
    return records.filter(is_revisit | _is_full_response()).select(
        canonical_url("url").alias("canonical_url"),
        "captured_at",
        (F.col("record_type") == "response").alias("is_response"),
        _record_locator().alias("place"),
        F.when(is_revisit, _record_details("url", "refers_to")).alias("revisit"),
    )


def _as_of_join_responses(timeline: DataFrame) -> DataFrame:
    """As-of join each revisit to the locator of its latest earlier response (``original_place``).

    The timeline is range-partitioned evenly, so one URL can span partitions. Each partition is
    searched independently, falling back to the URL's latest response in the preceding partitions.
    """
    sort_keys = ["captured_at", "is_response", "place"]
    partitioned_df = checkpoint_to_parquet(timeline).repartitionByRange(
        "canonical_url", *sort_keys
    )
    partitioned_df = checkpoint_to_parquet(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    partition_keys = ["canonical_url", "range"]
    latest_response = F.max(
        F.when(F.col("is_response"), F.struct("captured_at", "place"))
    )
    url_window = Window.partitionBy("canonical_url").orderBy("range")
    prior_latest = F.max("latest").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = partitioned_df.groupBy(*partition_keys).agg(
        latest_response.alias("latest")
    )
    carryover_df = carryover_df.select(
        *partition_keys, prior_latest.alias("inherited")
    ).dropna()
    local_window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    local_latest = latest_response.over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        equi_join(partitioned_df, carryover_df, partition_keys)
        .withColumn("original_place", F.coalesce(local_latest, "inherited")["place"])
        .withColumn(
            "is_repeat", F.lag("place").over(local_window).eqNullSafe(F.col("place"))
        )
        .filter(~F.col("is_response") & ~F.col("is_repeat"))
        .select("canonical_url", "captured_at", "place", "revisit", "original_place")
    )


def _join_originals(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each revisit to its ``original``, salting hot keys to mitigate skew."""
    join_keys = ["original_place", "salt"]
    num_salts = find_hot_keys(revisits, ["original_place"]).piece_count().cast("long")
    originals = responses.select(
        _record_locator().alias("original_place"),
        _record_details("captured_at", "payload").alias("original"),
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    # Deduplicate on the join keys to avoid an extra shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy("original.record_id")
    )
    originals = originals.withColumn("copy", row_number).filter(F.col("copy") == 1)
    salted_revisits = revisits.withColumn(
        "salt", F.pmod(F.xxhash64("place"), num_salts)
    )
    return salted_revisits.join(originals, join_keys, "left")


def _classify_revisit(revisit: Column, original: Column) -> Column:
    """Return the resolution status, comparing only validators that are present on both records."""

    def header_matches(name: str) -> Column:
        # A 304 uses weak ETag comparison, which ignores the W/ prefix.
        values = (
            _get_header(record["headers"], name) for record in (revisit, original)
        )
        revisit_value, original_value = (
            F.regexp_replace(value, "^W/", "") for value in values
        )
        return revisit_value == original_value

    validators_match = F.least(
        revisit["payload_digest"] == original["payload_digest"],
        revisit["refers_to"] == original["record_id"],
        F.coalesce(header_matches("etag"), header_matches("last-modified")),
    )
    return (
        F.when(original.isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _get_header(headers: Column, name: str) -> Column:
    """Return all values of a header joined by commas, or null if there are none."""
    values = F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]
    return F.nullif(F.array_join(values, ","), F.lit(""))


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the updatable new headers."""
    hop_by_hop_names = F.split(
        F.lower(F.coalesce(_get_header(new_headers, "connection"), F.lit(""))), " *, *"
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*_NON_UPDATABLE_HEADERS) & ~F.array_contains(
            hop_by_hop_names, name
        )

    def apply_updates(updates: Column) -> Column:
        updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
        unchanged = F.filter(
            stored_headers,
            lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
        )
        return F.concat(unchanged, updates)

    # Bind the updates through a one-element array to avoid recomputing them per stored header.
    return F.transform(F.array(F.filter(new_headers, is_updatable)), apply_updates)[0]
