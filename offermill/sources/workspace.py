"""Scratch space in the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offermill.session import is_local_mode
from offermill.sources import folders

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_in_block")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="offermill-"))
        folder = spark_context.getCheckpointDir()
    return folder.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Paths and table names unique to a single run."""

    root: str
    token: str

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        """Return a workspace with a unique root path under the shared folder."""
        token = uuid.uuid4().hex[:16]
        return cls(f"{shared_folder(spark)}/offermill-{token}", token)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        """Return a run-specific catalog name that cannot collide with a user's table."""
        return f"{name}_{self.token}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the application or enclosing ``short_lived`` exits."""
    folder = folders.reserve_temporary(spark, Workspace.create(spark).root)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    token = _scoped_scratch_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folders.release_temporary(spark, folder)


def checkpoint_to_parquet(df: DataFrame, scratch_path: str | None = None) -> DataFrame:
    """Materialize a DataFrame in a scratch folder so that later actions see the same rows.

    Works like ``checkpoint()`` but uses Parquet, which is several times faster to write, supports
    partial reads, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_path or scratch_folder(spark)}/frozen"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
