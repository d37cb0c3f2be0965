"""Test helpers for the training data operators. All generated text is synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offermill.session import create_small_dataframe


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(count)]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def tokenizer_file(name: str) -> str:
    """Return the path of a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
