"""Filter a wide table by joining it to a narrow table of keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.operators.joins import fits_broadcast
from offermill.sources.workspace import checkpoint_to_parquet


def broadcast_keys_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint the join keys and, if small enough, broadcast them to avoid shuffling the texts."""
    keys_df = checkpoint_to_parquet(keys_df)
    return F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
