"""Tests for publishing tables by path and catalog name, and for scratch directories."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offermill.sources import folders
from offermill.sources.tables import count_rows, publish_table, read_table, write_table
from offermill.sources.workspace import (
    checkpoint_to_parquet,
    scratch_folder,
    shared_folder,
    short_lived,
)
from tests.support import assert_same_rows, with_failing_tasks


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, tmp_path):
    path = str(tmp_path / "it's a table")
    publish_table(spark.range(3), path, "self_derived")
    snapshot_df = read_table(spark, path)
    publish_table(read_table(spark, path).filter("id > 0"), path, "self_derived")
    assert_same_rows(read_table(spark, path), [(1,), (2,)])
    assert count_rows(spark, "self_derived") == 2
    assert snapshot_df.count() == 3


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_table(spark.range(3), path, "survivor")
    with pytest.raises(PySparkException, match="made-up failure"):
        publish_table(with_failing_tasks(spark.range(9)), path, "survivor")
    assert read_table(spark, path).count() == count_rows(spark, "survivor") == 3
    publish_table(spark.range(9), path, "survivor")
    assert read_table(spark, path).count() == count_rows(spark, "survivor") == 9


def test_publish_supports_partitioned_orc_tables(spark, tmp_path):
    df = spark.range(6).withColumn("campaign", (F.col("id") % 2).cast("int"))
    publish_table(
        df, str(tmp_path), "by_campaign", fmt="orc", partition_by=["campaign"]
    )
    assert_same_rows(spark.table("by_campaign"), df)
    assert_same_rows(read_table(spark, str(tmp_path), "orc"), df)


def test_publish_does_not_overwrite_unversioned_data_or_managed_tables(spark, tmp_path):
    unversioned_path = str(tmp_path / "plain")
    spark.range(2).write.parquet(unversioned_path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), unversioned_path)
    assert read_table(spark, unversioned_path).count() == 2

    spark.range(4).write.saveAsTable("managed_by_spark")
    with pytest.raises(ValueError, match="managed"):
        publish_table(spark.range(5), str(tmp_path / "new"), "managed_by_spark")
    assert count_rows(spark, "managed_by_spark") == 4


def test_checkpoint_materializes_rows_in_shared_folder(spark):
    checkpoint_df = checkpoint_to_parquet(
        spark.range(5).select(F.current_timestamp().alias("at"))
    )
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in checkpoint_df.inputFiles())
    assert checkpoint_df.collect() == checkpoint_df.select("*").collect()


def test_short_lived_context_deletes_only_its_own_scratch_folders(spark, tmp_path):
    outer_dir = scratch_folder(spark)
    with short_lived(spark):
        inner_dir = scratch_folder(spark)
        df = checkpoint_to_parquet(
            checkpoint_to_parquet(spark.range(3), inner_dir), outer_dir
        )
    assert not folders.exists(spark, inner_dir) and df.count() == 3
    folders.release_temporary(spark, str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(mock_session({"spark.checkpoint.dir": "hdfs:///scratch/"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_session({}))
