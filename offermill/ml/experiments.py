"""Experiment tracking, backed by a table of training runs and a table of their metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.session import create_small_dataframe
from offermill.sources import folders

_ENTRIES_TYPE = "array<struct<key: string, value: string>>"
RUNS_SCHEMA = (
    "run_id bigint, experiment string, status string, started_at timestamp_ntz, "
    f"ended_at timestamp_ntz, tags {_ENTRIES_TYPE}, params {_ENTRIES_TYPE}"
)
METRICS_SCHEMA = "run_id bigint, metric_name string, metric_value double, step bigint, logged_at timestamp_ntz"

FINISHED = "FINISHED"
# Map each report column to the tag or parameter key that runs log it under.
TAG_KEYS = {"domain_tag": "domain", "predict_tag": "predict"}
PARAMETER_KEYS = {
    "num_trees": "numTrees",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
}
# Tag that holds the path of a run's saved model.
MODEL_TAG = "offermill.model"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the log."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class ExperimentLog:
    """Two append-only Parquet tables under one folder. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def runs(self) -> DataFrame:
        """Read the runs table, with one row per run."""
        return self._read("runs", RUNS_SCHEMA)

    def metrics(self) -> DataFrame:
        """Read the metrics table, with one row per logged value."""
        return self._read("metrics", METRICS_SCHEMA)

    def append(self, runs: DataFrame, metrics: DataFrame) -> None:
        """Append runs, writing their metrics first so that a run is never visible without them."""
        metrics.write.parquet(f"{self.folder}/metrics", mode="append")
        runs.write.parquet(f"{self.folder}/runs", mode="append")

    def artifact_path(self, run_id: int, name: str) -> str:
        """Return the qualified path of a run artifact, such as its model."""
        return folders.qualify_path(
            self.spark, f"{self.folder}/artifacts/{run_id}/{name}"
        )

    def record(
        self,
        run_id: int,
        experiment: str,
        started_at: datetime,
        tags: Mapping[str, object],
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
        status: str = FINISHED,
    ) -> None:
        """Log a run that has just ended, skipping metrics whose value is None."""
        ended_at = utc_now()
        run_row = (
            run_id,
            experiment,
            status,
            started_at,
            ended_at,
            _to_entries(tags),
            _to_entries(params),
        )
        metric_rows = [
            (run_id, name, value, 0, ended_at)
            for name, value in metrics.items()
            if value is not None
        ]
        self.append(
            create_small_dataframe(self.spark, [run_row], RUNS_SCHEMA),
            create_small_dataframe(self.spark, metric_rows, METRICS_SCHEMA),
        )

    def unused_id(self) -> int:
        """Return the next available run ID."""
        # Check the metrics table too, so that a new run does not inherit orphaned metrics.
        used_ids = self.runs().select("run_id").union(self.metrics().select("run_id"))
        return (used_ids.agg(F.max("run_id")).first()[0] or 0) + 1

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        if not folders.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def run_overview(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one flattened row per run, with its tags, forest parameters and latest ``auc``."""
    flattened_runs = _with_latest_auc(runs, metrics, "left").fillna(0, ["auc_entries"])
    return flattened_runs.select(
        "run_id",
        "experiment",
        "status",
        *TAG_KEYS,
        *PARAMETER_KEYS,
        "auc",
        "auc_entries",
    )


def best_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each experiment's finished run with the highest ``auc``; ties go to the earliest."""
    best_run = F.min_by(
        F.struct("run_id", "auc", *PARAMETER_KEYS),
        F.struct(-F.col("auc"), "started_at", "run_id"),
    )
    return (
        _finished_with_auc(runs, metrics)
        .groupBy("experiment")
        .agg(best_run.alias("winner"), F.count("*").alias("candidates"))
        .select("experiment", "winner.*", "candidates")
    )


def rank_models(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return finished runs with a saved ``model``, by descending ``auc``, then earliest start."""
    model_runs = runs.withColumn("model", _get_first_value("tags", MODEL_TAG))
    model_runs = model_runs.filter(
        (F.col("status") == FINISHED) & F.col("model").isNotNull()
    )
    return (
        _with_latest_auc(model_runs, metrics, "left")
        .orderBy(F.desc("auc"), "started_at", "run_id")
        .select("run_id", *PARAMETER_KEYS, "auc", "model")
    )


def parameter_effects(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Summarise the ``auc`` of finished runs for each combination of forest parameters."""
    return (
        _finished_with_auc(runs, metrics)
        .groupBy(*PARAMETER_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("experiment").alias("experiments"),
            F.avg("auc").alias("mean_auc"),
            F.min("auc").alias("min_auc"),
            F.max("auc").alias("max_auc"),
        )
    )


def _finished_with_auc(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    return _with_latest_auc(runs.filter(F.col("status") == FINISHED), metrics, "inner")


def _with_latest_auc(runs: DataFrame, metrics: DataFrame, how: str) -> DataFrame:
    """Add each run's latest ``auc``, flattening tags and params to avoid shuffling long notes."""
    sort_columns = ["step", "logged_at", "metric_value"]
    latest_auc = (
        metrics.filter((F.col("metric_name") == "auc") & ~F.isnan("metric_value"))
        .select("run_id", *sort_columns)
        .distinct()
        .groupBy("run_id")
        .agg(
            F.max(F.struct(*sort_columns)).metric_value.alias("auc"),
            F.count("*").alias("auc_entries"),
        )
    )
    flattened_runs = runs.withColumns(
        {column: _get_first_value("tags", key) for column, key in TAG_KEYS.items()}
        | {column: _get_int_parameter(key) for column, key in PARAMETER_KEYS.items()}
    )
    return flattened_runs.drop("tags", "params").join(latest_auc, "run_id", how)


def _get_first_value(entries_column: str, key: str) -> Column:
    position = F.array_position(F.col(entries_column)["key"], key).cast("int")
    return F.get(F.col(entries_column)["value"], position - 1)


def _get_int_parameter(key: str) -> Column:
    value = _get_first_value("params", key)
    return F.when(value.rlike(r"\A[0-9]{1,9}\z"), value.try_cast("int"))


def _to_entries(values: Mapping[str, object]) -> list[dict[str, str]]:
    return [{"key": key, "value": str(value)} for key, value in values.items()]
