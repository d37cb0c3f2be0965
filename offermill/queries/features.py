"""Queries that prepare offers for the purchase model: splits, encodings and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.measures import is_labelled
from offermill.ml.encoding import category_drift, index_categories, one_hot_slots
from offermill.ml.features import FeatureStages, bin_previous_spend
from offermill.ml.profiles import SPEND, FeatureSet, count_profiles
from offermill.operators.sampling import balance_classes, split_customers, split_rows
from offermill.plans.modelling import build_feature_table
from offermill.queries.inputs import (
    load,
    load_history,
    load_tagged_offers,
    segments_sql,
)
from offermill.queries.reports import SPEND_QUINTILES_SQL
from offermill.schemas import CATEGORY_COLUMNS
from offermill.sources.tables import read_table
from offermill.sources.workspace import Workspace


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled offers into training (70%) and validation (30%) sets."""
    return split_rows(load_history(spark, data_dir).filter(is_labelled()))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a class-balanced sample: all conversions and about half of the non-conversions."""
    return balance_classes(load_history(spark, data_dir))


def customer_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/30 by customer, so no customer is in both the training and validation sets."""
    return split_customers(load_history(spark, data_dir))


CUSTOMER_SPLIT_SQL = """
SELECT customer,
    if(('0x' || md5('2019:' || customer)[:8])::BIGINT % 100 < 70, 'train', 'validation') AS side,
    count(*) AS offers, count(*) FILTER (conversion = 1) AS conversions
FROM campaign_history WHERE customer NOTNULL GROUP BY customer"""


def quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin previous spend into quintiles of roughly equal size."""
    return bin_previous_spend(load_history(spark, data_dir))


SPEND_BINS_SQL = f"""
SELECT previous_spend, row_count,
    if(previous_spend NOTNULL, list_unique([c FOR c IN cuts IF c <= previous_spend]), NULL)::INT
        AS previous_spend_binned
FROM (
    SELECT previous_spend, count(*) AS row_count, ({SPEND_QUINTILES_SQL}) AS cuts
    FROM campaign_history GROUP BY previous_spend
)"""


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categories by historical frequency, reserving an extra index for unseen values."""
    return index_categories(
        load_history(spark, data_dir), load(spark, data_dir, "offer_stream")
    )


CATEGORY_INDEX_SQL = f"""
WITH offers AS (
    SELECT false AS live, {", ".join(CATEGORY_COLUMNS)} FROM campaign_history
    UNION ALL SELECT true, {", ".join(CATEGORY_COLUMNS)} FROM offer_stream
), counts AS (
    SELECT dimension AS feature, segment AS category, count(*) FILTER (NOT live) AS history_rows,
        count(*) FILTER (live) AS live_rows, segment NOTNULL AND history_rows > 0 AS known
    FROM ({segments_sql("offers", CATEGORY_COLUMNS)}) GROUP BY dimension, segment
)
SELECT feature, category,
    if(known,
        row_number() OVER (PARTITION BY feature, known ORDER BY history_rows DESC, category) - 1,
        count(*) FILTER (known) OVER (PARTITION BY feature))::INT AS category_index,
    history_rows, live_rows
FROM counts"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode live offers with the categories learned from the campaign history."""
    encoded = one_hot_slots(
        load_history(spark, data_dir), load(spark, data_dir, "offer_stream")
    )
    index_columns = [f"{feature}_slot" for feature in CATEGORY_COLUMNS]
    return encoded.select("customer", "delivery", "width", *index_columns)


_ONE_HOT_LOOKUPS_SQL = ", ".join(
    f"(SELECT slot FROM slots WHERE feature = '{name}' AND category = {name}::TEXT) AS {name}_slot"
    for name in CATEGORY_COLUMNS
)

LIVE_ONE_HOT_INDICES_SQL = f"""
WITH slots AS (
    SELECT feature, category, row_number() OVER (
        ORDER BY list_position({list(CATEGORY_COLUMNS)}, feature), category_index
    )::INT - 1 AS slot
    FROM ({CATEGORY_INDEX_SQL}) WHERE category NOTNULL AND history_rows > 0
)
SELECT customer, delivery, (SELECT count(*) FROM slots)::INT AS width, {_ONE_HOT_LOOKUPS_SQL}
FROM offer_stream"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift between the campaign history and live offers."""
    return category_drift(
        load_history(spark, data_dir), load(spark, data_dir, "offer_stream")
    )


CATEGORY_DRIFT_SQL = f"""
SELECT feature,
    count(category) FILTER (history_rows = 0) AS unseen_categories,
    sum(if(history_rows = 0 AND category NOTNULL, live_rows, 0))::BIGINT AS unseen_rows,
    sum(abs(history_rows / (SELECT nullif(count(*), 0) FROM campaign_history)
        - live_rows / (SELECT nullif(count(*), 0) FROM offer_stream))) / 2 AS distance
FROM (SELECT unnest({list(CATEGORY_COLUMNS)}) AS feature)
LEFT JOIN ({CATEGORY_INDEX_SQL}) USING (feature)
GROUP BY feature"""


def assemble_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble live offers' spend and indicators into vectors, scaled by historical ranges."""
    stages = FeatureStages.fit(
        count_profiles(load_history(spark, data_dir)), FeatureSet(bins=None)
    )
    df = stages.tabulate(
        load(spark, data_dir, "offer_stream").filter(F.lit(not stages.is_empty))
    )
    scaled_spend = F.col("scaled_numbers")[0].alias("scaled_spend")
    return df.select("customer", SPEND, scaled_spend, "scaled_indicators")


def feature_stages_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature stages once, then reload them to build the wave's feature table."""
    workspace = Workspace.create(spark)
    stages_path = workspace.path("stages")
    table_path = workspace.path("features")
    FeatureStages.fit(count_profiles(load_history(spark, data_dir))).save(
        spark, stages_path
    )
    offers = load_tagged_offers(spark, data_dir)
    build_feature_table(offers, stages_path, table_path, kept=["feed", "customer"])
    return read_table(spark, table_path)
