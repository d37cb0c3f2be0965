"""SparkSession setup and session-level helpers."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS_LOCK = threading.RLock()


def get_session(app_name: str = "offermill") -> SparkSession:
    """Return a session for CLI jobs. Master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise process in one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def column_named(name: str) -> Column:
    """Return a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@contextmanager
def temporary_settings(
    spark: SparkSession, choose: Callable[[SparkSession], Mapping[str, str]]
) -> Iterator[None]:
    """Override session settings within a block and restore the previous values on exit."""

    def apply_settings(settings: Mapping[str, str | None]) -> None:
        for key, value in settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    with _SETTINGS_LOCK:
        overrides = choose(spark)
        previous_settings = {key: spark.conf.get(key, None) for key in overrides}
        try:
            apply_settings(overrides)
            yield
        finally:
            apply_settings(previous_settings)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently and return results in the order of ``items``."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping per item gives every thread its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
