"""Explicit schemas for the feeds and the curated table. Every field is nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY_TYPE = DecimalType(10, 0)
AVERAGE_MONEY_TYPE = DecimalType(14, 4)

_OFFER_FIELDS = [
    StructField("customer", LongType()),
    StructField("last_purchase", StringType()),
    StructField("previous_spend", MONEY_TYPE),
    StructField("mens", IntegerType()),
    StructField("womens", IntegerType()),
    StructField("customer_location", StringType()),
    StructField("newbie", IntegerType()),
    StructField("channel", StringType()),
    StructField("campaign", IntegerType()),
]
_OUTCOME_FIELDS = [
    StructField("conversion", IntegerType()),
    StructField("spend", MONEY_TYPE),
]

OFFER_FEED_SCHEMA = StructType(
    [*_OFFER_FIELDS, StructField("dm_campaign", StringType())]
)
RESULT_FEED_SCHEMA = StructType(
    [StructField("customer_id", LongType()), *_OUTCOME_FIELDS]
)
CURATED_SCHEMA = StructType([*_OFFER_FIELDS, *_OUTCOME_FIELDS])

# Offers have no ID column, so these columns form the composite key.
OFFER_COLUMNS = tuple(field.name for field in _OFFER_FIELDS)
MONEY_COLUMNS = ("previous_spend", "spend")
CATEGORY_COLUMNS = (
    "mens",
    "womens",
    "customer_location",
    "newbie",
    "channel",
    "campaign",
)


@dataclass(frozen=True)
class FeedLayout:
    """The schema and header setting of a feed's CSV files."""

    schema: StructType
    has_header: bool

    @property
    def header(self) -> str | None:
        """The expected header line, or None for headerless feeds."""
        return ",".join(self.schema.names) if self.has_header else None


FEEDS = {
    "web": FeedLayout(OFFER_FEED_SCHEMA, has_header=True),
    "app": FeedLayout(OFFER_FEED_SCHEMA, has_header=True),
    "results": FeedLayout(RESULT_FEED_SCHEMA, has_header=True),
    "stream": FeedLayout(CURATED_SCHEMA, has_header=False),
}
OFFER_FEEDS = ("web", "app")
BATCH_FEEDS = (*OFFER_FEEDS, "results")
