"""Queries over the experiment log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.ml import experiments
from offermill.ml.model import LARGE_FOREST, SMALL_FOREST
from offermill.ml.profiles import FEATURE_COLUMNS
from offermill.ml.training import Holdout
from offermill.plans.modelling import run_experiment, score_with_best_run
from offermill.queries.inputs import load, load_history, load_tagged_offers
from offermill.sources.tables import read_table
from offermill.sources.workspace import Workspace


def _load_experiment_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "experiment_runs"), load(
        spark, data_dir, "run_metrics"
    )


def experiment_log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a training run in a copy of the experiment log and return the stored record."""
    log = experiments.ExperimentLog(spark, Workspace.create(spark).path("experiments"))
    log.append(*_load_experiment_log(spark, data_dir))
    is_new_run = F.col("run_id") == run_experiment(load_history(spark, data_dir), log)
    run_df = experiments.run_overview(
        log.runs().filter(is_new_run), log.metrics().filter(is_new_run)
    )
    return run_df.drop("auc_entries").withColumn(
        "stored_runs", F.lit(log.runs().count()).cast("long")
    )


def best_run_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a run per random forest config, then score the current wave with the best logged run."""
    workspace = Workspace.create(spark)
    log = experiments.ExperimentLog(spark, workspace.path("experiments"))
    log.append(*_load_experiment_log(spark, data_dir))
    history = load_history(spark, data_dir)
    holdout = Holdout.draw(history)
    for settings in (SMALL_FOREST, LARGE_FOREST):
        run_experiment(history, log, settings=settings, holdout=holdout)
    offers = load_tagged_offers(spark, data_dir).select(
        "feed", "customer", *FEATURE_COLUMNS
    )
    score_with_best_run(offers, log, workspace.path("scores"))
    return read_table(spark, workspace.path("scores")).drop("scored", "prediction")


def _map_lookup_sql(entries_column: str, key: str) -> str:
    return f"[entry.value FOR entry IN {entries_column} IF entry.key = '{key}'][1]"


def _parameter_sql(key: str) -> str:
    return f"TRY_CAST(regexp_extract({_map_lookup_sql('params', key)}, '^[0-9]{{1,9}}$') AS INT)"


_FLAT_RUNS_SQL = f"""
SELECT run_id, experiment, status, started_at,
    {_map_lookup_sql("tags", "domain")} AS domain_tag, {_map_lookup_sql("tags", "predict")} AS predict_tag,
    {_parameter_sql("numTrees")} AS num_trees, {_parameter_sql("maxDepth")} AS max_depth,
    {_parameter_sql("maxBins")} AS max_bins, auc, coalesce(entries, 0) AS auc_entries
FROM experiment_runs LEFT JOIN (
    SELECT run_id, last(metric_value ORDER BY step, logged_at, metric_value) AS auc,
        count(DISTINCT (step, logged_at, metric_value)) AS entries
    FROM run_metrics
    -- Parquet statistics leave NaN out, which leads DuckDB to drop a filter on isnan().
    WHERE metric_name = 'auc' AND metric_value::VARCHAR NOT LIKE '%nan'
    GROUP BY run_id
) USING (run_id)"""


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log into one row per run, with its tags, parameters and latest AUC."""
    return experiments.run_overview(*_load_experiment_log(spark, data_dir))


RUN_OVERVIEW_SQL = f"SELECT * EXCLUDE (started_at) FROM ({_FLAT_RUNS_SQL})"


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished run with the highest AUC in each experiment."""
    return experiments.best_runs(*_load_experiment_log(spark, data_dir))


BEST_RUNS_SQL = f"""
SELECT experiment, run_id, auc, num_trees, max_depth, max_bins,
    count(*) OVER (PARTITION BY experiment) AS candidates
FROM ({_FLAT_RUNS_SQL})
WHERE status = 'FINISHED' AND auc NOTNULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, started_at, run_id) = 1"""


def run_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the logged AUC for each combination of random forest hyperparameters."""
    return experiments.parameter_effects(*_load_experiment_log(spark, data_dir))


PARAMETER_EFFECTS_SQL = f"""
SELECT num_trees, max_depth, max_bins, count(*) AS runs, count(DISTINCT experiment) AS experiments,
    avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc
FROM ({_FLAT_RUNS_SQL}) WHERE status = 'FINISHED' AND auc NOTNULL GROUP BY ALL"""
