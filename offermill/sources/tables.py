"""Versioned tables with atomic overwrites, accessed by path or by catalog name.

Overwriting a Parquet folder empties it first, so a failed job loses the table and a job cannot
read the table it overwrites. Instead, each write goes to a new numbered folder under the table's
path and is committed with a marker file. Nothing is renamed or deleted, so commits are atomic on
object stores too, and concurrent readers are unaffected. Each table supports one writer at a time.

Each version is a full snapshot. Streams may add change sets to it, which are merged on read.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offermill.operators.latest import latest_per_key
from offermill.session import column_named
from offermill.sources import folders

CHANGES_SUFFIX = "_changes"

_VERSION_GLOB = "v" + "[0-9]" * 9
_COMPLETE = "_COMPLETE"
_LAYOUT = "_LAYOUT"


@dataclass(frozen=True)
class Layout:
    """Storage metadata for a version. Change sets also record the merge ``keys`` and ``order``."""

    fmt: str = "parquet"
    partition_by: Sequence[str] = ()
    schema: dict | None = None
    keys: Sequence[str] = ()
    order: Sequence[str] = ()


class TableWriter:
    """Writes versions of a table, caching the latest version number to avoid repeated listings."""

    def __init__(self, path: str):
        self.path = path
        self._last_number: int | None = None

    def is_up_to_date(self, spark: SparkSession) -> bool:
        """Return whether a version number is cached and no newer version has been added."""
        return self._last_number is not None and not folders.exists(
            spark, self._next_folder()
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Refresh the cached version number by listing the table's folder."""
        version_names = folders.names_in(spark, self.path, _VERSION_GLOB)
        if not version_names and folders.names_in(spark, self.path, "[!_.]*"):
            raise FileExistsError(
                f"{self.path} holds other data; publish to a folder of its own"
            )
        self._last_number = (
            int(version_names[-1].removeprefix("v")) if version_names else 0
        )

    @contextmanager
    def new_version(self, spark: SparkSession) -> Iterator[str]:
        """Yield an unused folder path and commit it as the current version on success."""
        if not self.is_up_to_date(spark):
            self.catch_up(spark)
        yield self._next_folder()
        folders.create_marker_file(spark, f"{self._next_folder()}/{_COMPLETE}")
        self._last_number += 1

    def write(self, df: DataFrame, **layout_fields: object) -> str:
        """Write a DataFrame as the next version and return its folder."""
        spark = df.sparkSession
        layout = Layout(schema=df.schema.jsonValue(), **layout_fields)
        with self.new_version(spark) as folder:
            df.write.format(layout.fmt).partitionBy(*layout.partition_by).save(folder)
            folders.write_text(spark, f"{folder}/{_LAYOUT}", json.dumps(asdict(layout)))
        return folder

    def _next_folder(self) -> str:
        return f"{self.path}/v{self._last_number + 1:09d}"


def list_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the committed version folders under a path, newest first."""
    for name in reversed(folders.names_in(spark, path, _VERSION_GLOB)):
        if folders.exists(spark, f"{path}/{name}/{_COMPLETE}"):
            yield f"{path}/{name}"


def current_location(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version, or ``path`` if there is none."""
    return next(list_versions(spark, path), path)


def new_version(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Return a ``TableWriter.new_version`` context manager for a single write."""
    return TableWriter(path).new_version(spark)


def table_layout(spark: SparkSession, path: str, fmt: str = "parquet") -> Layout:
    """Return the current storage layout, falling back to ``fmt`` for plain files and folders."""
    layout_path = f"{current_location(spark, path)}/{_LAYOUT}"
    has_layout = folders.exists(spark, layout_path)
    return (
        Layout(**json.loads(folders.read_text(spark, layout_path)))
        if has_layout
        else Layout(fmt)
    )


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the table with a new version. ``df`` may be derived from the same table."""
    TableWriter(path).write(df, fmt=fmt, partition_by=partition_by)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table's current version with its change sets merged, or any plain file or folder."""
    location = current_location(spark, path)
    snapshot_df = _load(spark, [location], table_layout(spark, location, fmt))
    change_sets = list(list_versions(spark, f"{location}/{CHANGES_SUFFIX}"))
    if not change_sets:
        return snapshot_df
    layout = table_layout(spark, change_sets[0])
    return latest_per_key(
        snapshot_df.unionByName(_load(spark, change_sets, layout)),
        layout.keys,
        layout.order,
    )


def _load(spark: SparkSession, locations: list[str], layout: Layout) -> DataFrame:
    schema = layout.schema and StructType.fromJson(layout.schema)
    df = spark.read.load(locations, layout.fmt, schema)
    return df.select(*map(column_named, schema.names)) if layout.partition_by else df


def register_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet"
) -> None:
    """Register the table's current data in the catalog, replacing any entry with the same name."""
    location = folders.qualify_path(spark, current_location(spark, path))
    if not folders.exists(spark, location):
        raise FileNotFoundError(location)
    if folders.exists(spark, f"{location}/{CHANGES_SUFFIX}"):
        raise ValueError(
            f"a name cannot show the live changes at {path}; use read_table"
        )
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(
                f"{name} is a managed table; dropping the name would delete its data"
            )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(
        name, path=location, source=table_layout(spark, location, fmt).fmt
    )
    if folders.names_in(spark, location, "*=*"):
        spark.catalog.recoverPartitions(name)


def registered_location(spark: SparkSession, name: str) -> str | None:
    """Return the storage location of a catalog table, or None for a view."""
    description_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    return json.loads(description_df.first()[0]).get("location")


def publish_table(
    df: DataFrame,
    path: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new table version and register it in the catalog."""
    write_table(df, path, fmt, partition_by)
    register_table(df.sparkSession, name, path, fmt)


def select_all(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table through Spark SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})


def count_rows(spark: SparkSession, name: str) -> int:
    """Count the rows of a catalog table through Spark SQL."""
    return spark.sql("SELECT count(*) FROM IDENTIFIER(:name)", {"name": name}).first()[
        0
    ]
