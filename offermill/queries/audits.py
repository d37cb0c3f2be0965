"""Data-quality queries over the current wave and the campaign history."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from offermill.operators import quality, spelling
from offermill.operators.feeds import merge_feeds, merge_tagged_feeds
from offermill.queries.inputs import (
    OFFER_COLUMNS_SQL,
    ROUNDED_OFFERS_SQL,
    TAGGED_OFFERS_SQL,
    WAVE_TABLES,
    load,
    load_feeds,
    load_history,
    load_wave,
    round_money_sql,
    segments_sql,
)
from offermill.queries.publishing import JOINED_OFFERS_SQL
from offermill.schemas import CATEGORY_COLUMNS, OFFER_FEED_SCHEMA, RESULT_FEED_SCHEMA

_STORED_TABLES = (*WAVE_TABLES, "campaign_history")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the merge, join and deduplication steps."""
    return quality.reconcile_load(*load_wave(spark, data_dir))


LOAD_COUNTS_SQL = f"""
WITH joined AS ({JOINED_OFFERS_SQL}), kept AS (SELECT DISTINCT * FROM joined)
SELECT (SELECT count(*) FROM web_offers) AS web_rows,
    (SELECT count(*) FROM app_offers) AS app_rows,
    (SELECT count(*) FROM offer_results) AS result_rows,
    merged_rows, joined_rows, joined_rows - curated_rows AS duplicate_rows,
    curated_rows, dm_null_rows,
    dm_null_rows / nullif(curated_rows, 0) AS dm_null_share,
    dm_null_rows / nullif(merged_rows, 0) AS dm_null_per_merged
FROM (
    SELECT (SELECT count(*) FROM ({TAGGED_OFFERS_SQL})) AS merged_rows,
        (SELECT count(*) FROM joined) AS joined_rows,
        count(*) AS curated_rows, count(*) - count(dm_campaign) AS dm_null_rows
    FROM kept
)"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate offers with the number of occurrences in each feed."""
    return quality.find_duplicate_offers(*load_feeds(spark, data_dir))


DUPLICATE_OFFERS_SQL = f"""
SELECT {OFFER_COLUMNS_SQL}, dm_campaign,
    count(*) FILTER (feed = 'web') AS web_copies, count(*) FILTER (feed = 'app') AS app_copies
FROM ({ROUNDED_OFFERS_SQL}) GROUP BY ALL HAVING count(*) > 1"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each feed and in the campaign history, as stored."""
    tables = {name: load(spark, data_dir, name) for name in _STORED_TABLES}
    counts = {name: quality.count_duplicates(df) for name, df in tables.items()}
    return merge_tagged_feeds(counts, "source_table")


DUPLICATE_COUNTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS source_table, coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(*) AS distinct_rows, row_count - distinct_rows AS duplicate_rows,
    max(copies) AS most_copies
FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)"""
    for name in _STORED_TABLES
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and null rate for each column of each feed."""
    return quality.null_profile(
        {name: load(spark, data_dir, name) for name in WAVE_TABLES}
    )


NULL_COUNTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
    count(*) FILTER ({column} ISNULL) AS null_count, null_count / nullif(row_count, 0) AS null_share
FROM {name}"""
    for name, schema in zip(
        WAVE_TABLES, (OFFER_FEED_SCHEMA, OFFER_FEED_SCHEMA, RESULT_FEED_SCHEMA)
    )
    for column in schema.names
)


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every categorical value in both feeds, to expose discrepancies."""
    return quality.value_profile(*load_feeds(spark, data_dir))


VALUE_COUNTS_SQL = f"""
WITH offers AS ({TAGGED_OFFERS_SQL})
SELECT dimension AS column_name, segment AS category,
    count(*) FILTER (feed = 'web') AS web_rows, count(*) FILTER (feed = 'app') AS app_rows
FROM ({segments_sql("offers", (*CATEGORY_COLUMNS, "dm_campaign"))}) GROUP BY ALL"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and channels that are likely spelling variants of a more frequent value."""
    return spelling.find_spelling_variants(merge_feeds(*load_feeds(spark, data_dir)))


# DuckDB's edit distance counts bytes, so map each pair's non-ASCII characters to control codes.
SPELLING_SUGGESTIONS_SQL = rf"""
WITH counted AS (
    SELECT column_name, category, web_rows + app_rows AS n,
        translate(trim(category, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS t
    FROM ({VALUE_COUNTS_SQL})
    WHERE column_name IN ('customer_location', 'channel') AND category NOTNULL
), pairs AS (
    SELECT column_name, v.category AS variant, s.category AS suggestion,
        v.n AS variant_rows, s.n AS suggestion_rows, v.t AS written, s.t AS wanted,
        list_distinct(regexp_extract_all(v.t || s.t, '[^ -~]')) AS characters,
        coalesce(array_to_string(characters, ''), '') AS wide,
        array_to_string([chr(code::INT) FOR code IN range(1, 32)], '') AS narrow
    FROM counted v JOIN counted s USING (column_name)
    WHERE s.n > v.n AND abs(length(s.t) - length(v.t)) <= 2
)
SELECT column_name, variant, suggestion, variant_rows, suggestion_rows,
    levenshtein(translate(written, wide, narrow), translate(wanted, wide, narrow))::INT AS distance
FROM pairs
WHERE distance <= 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY column_name, variant ORDER BY suggestion_rows DESC, suggestion
)"""


def offers_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offers with no outcome after the join to results, with the reason for each."""
    return quality.offers_without_outcome(*load_wave(spark, data_dir))


OFFERS_WITHOUT_OUTCOME_SQL = f"""
SELECT feed, customer, channel, campaign,
    CASE WHEN customer ISNULL THEN 'no_customer' WHEN customer_id ISNULL THEN 'no_result'
        ELSE 'empty_result' END AS reason
FROM ({TAGGED_OFFERS_SQL}) LEFT JOIN offer_results ON customer = customer_id
WHERE conversion ISNULL"""


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the customer join key for missing results, orphan results and join fan-out."""
    return quality.audit_join_keys(*load_wave(spark, data_dir))


JOIN_KEY_CARDINALITY_SQL = f"""
WITH o AS (SELECT customer, count(*) AS n FROM ({TAGGED_OFFERS_SQL}) GROUP BY ALL),
r AS (SELECT customer_id, count(*) AS n FROM offer_results GROUP BY ALL),
ids AS (
    SELECT coalesce(customer, customer_id) AS id, coalesce(o.n, 0) AS a, coalesce(r.n, 0) AS b
    FROM o FULL JOIN r ON customer IS NOT DISTINCT FROM customer_id
)
SELECT if(id ISNULL, 'null_key', ['none', 'one', 'many'][least(a, 2) + 1]) AS offer_side,
    if(id ISNULL, 'null_key', ['none', 'one', 'many'][least(b, 2) + 1]) AS result_side,
    count(id) AS customers, sum(a)::BIGINT AS offer_rows, sum(b)::BIGINT AS result_rows,
    sum(if(id ISNULL, a, a * greatest(b, 1)))::BIGINT AS joined_rows
FROM ids GROUP BY ALL"""


def cross_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose profile differs between the web feed and the app feed."""
    return quality.cross_feed_conflicts(*load_feeds(spark, data_dir))


PROFILE_CONFLICTS_SQL = f"""
WITH offers AS (
    SELECT * REPLACE (
        if(customer_location = 'Suburbs', 'Suburban', customer_location) AS customer_location
    ) FROM ({ROUNDED_OFFERS_SQL}) WHERE customer NOTNULL
)
SELECT customer, dimension AS attribute,
    count(DISTINCT segment) FILTER (feed = 'web') AS web_values,
    count(DISTINCT segment) FILTER (feed = 'app') AS app_values,
    web_values + app_values - count(DISTINCT segment) AS shared_values
FROM ({segments_sql("offers", quality.PROFILE_ATTRIBUTES)})
GROUP BY customer, dimension
HAVING web_values > 0 AND app_values > 0 AND shared_values < count(DISTINCT segment)"""


def money_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the amounts in each feed that change or become null when rounded to whole units."""
    web, app, results = load_wave(spark, data_dir)
    amounts = (
        web.select("previous_spend"),
        app.select("previous_spend"),
        results.select("spend"),
    )
    return quality.audit_money_rounding(dict(zip(WAVE_TABLES, amounts)))


ROUNDING_EFFECTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS source_table, count(raw) AS amounts,
    count(raw) FILTER (whole ISNULL) AS unfit_amounts,
    count(*) FILTER (whole::DOUBLE > raw) AS rounded_up,
    count(*) FILTER (whole::DOUBLE < raw) AS rounded_down,
    fsum(raw) FILTER (whole NOTNULL) AS raw_total, sum(whole)::DECIMAL(20, 0) AS rounded_total
FROM (SELECT {column} AS raw, {round_money_sql(column)} AS whole FROM {name})"""
    for name, column in zip(WAVE_TABLES, ("previous_spend", "previous_spend", "spend"))
)


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each campaign that are invalid for training the purchase model."""
    return quality.check_training_input(load_history(spark, data_dir))


TRAINING_INPUT_AUDIT_SQL = """
SELECT campaign, count(*) AS row_count,
    count(*) FILTER (class = 1) AS missing_label, count(*) FILTER (class = 2) AS bad_label,
    count(*) FILTER (class = 3) AS missing_previous_spend, count(*) FILTER (class = 4) AS usable,
    avg(conversion) FILTER (class = 4) AS positive_share
FROM (
    SELECT *, CASE WHEN conversion ISNULL THEN 1 WHEN conversion NOT IN (0, 1) THEN 2
        WHEN previous_spend ISNULL THEN 3 ELSE 4 END AS class
    FROM campaign_history
) GROUP BY campaign"""
