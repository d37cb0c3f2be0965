"""Command-line interface: ``python -m offermill <command> --option value ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offermill.ml.experiments import ExperimentLog
from offermill.ml.model import LARGE_FOREST, ForestSettings, PurchaseModel
from offermill.operators.curation import curate
from offermill.operators.layout import check_layout, infer_column_types
from offermill.plans.daily import DailyLocations, refresh_report, run_day
from offermill.plans.intake import ValidatedIngestion
from offermill.plans.live import start_live_table
from offermill.plans.load import (
    correct_results,
    load_by_header,
    load_with_quarantine,
    merge_wave,
    publish_csv_wave,
)
from offermill.plans.modelling import (
    refresh_model,
    run_experiment,
    score_to_table,
    score_with_best_run,
    train_and_save,
)
from offermill.queries import queries_by_name
from offermill.session import get_session
from offermill.sources.archive import archive_feeds
from offermill.sources.tables import read_table, write_table
from offermill.streaming.sinks import Target, await_termination
from offermill.streaming.sources import csv_stream, line_stream


def check(
    spark: SparkSession, web: str, app: str, results: str, out: str, sep: str = ","
) -> None:
    """Validate the three CSV feeds; write layout, column types, valid and quarantined rows."""
    lines = archive_feeds(spark, {"web": web, "app": app, "results": results})
    write_table(check_layout(lines, sep), f"{out}/layout")
    write_table(infer_column_types(lines, sep), f"{out}/column_types")
    load_with_quarantine(lines, out, sep)


def ingest(spark: SparkSession, folder: str, table: str, sep: str = ",") -> None:
    """Load CSV files of any layout into a table, using header names and inferred types."""
    load_by_header(spark, folder, table, sep).show(truncate=60)


def load(
    spark: SparkSession,
    web: str,
    app: str,
    results: str,
    table: str,
    name: str,
    sep: str = ",",
) -> None:
    """Curate three folders of CSV files and overwrite the analytics table."""
    publish_csv_wave(spark, web, app, results, table, name, sep)


def merge(
    spark: SparkSession, web: str, app: str, results: str, table: str, name: str
) -> None:
    """Curate three feed tables and merge them into the analytics table."""
    merge_wave(
        curate(*[read_table(spark, path) for path in (web, app, results)]), table, name
    )


def correct(spark: SparkSession, corrections: str, table: str, name: str) -> None:
    """Apply a table of late-arriving corrections to the stored results."""
    correct_results(read_table(spark, corrections), table, name)


def report(spark: SparkSession, table: str, out: str) -> None:
    """Refresh the CSV report of average spend per conversion."""
    refresh_report(spark, table, out)


def daily(
    spark: SparkSession,
    web: str,
    app: str,
    results: str,
    table: str,
    name: str,
    out: str,
    run_id: str,
) -> None:
    """Build the table and report from three feed tables; reuse a run id to resume that run."""
    run_day(spark, DailyLocations(web, app, results, table, name, out), run_id)


def train(
    spark: SparkSession,
    table: str,
    models: str,
    trees: int = LARGE_FOREST.num_trees,
    depth: int = LARGE_FOREST.max_depth,
    bins: int = LARGE_FOREST.max_bins,
) -> None:
    """Train the purchase model and save it as <models>/forest-<trees>-<depth>-<bins>."""
    train_and_save(read_table(spark, table), models, ForestSettings(trees, depth, bins))


def experiment(
    spark: SparkSession,
    table: str,
    log: str,
    name: str,
    trees: int = LARGE_FOREST.num_trees,
    depth: int = LARGE_FOREST.max_depth,
    bins: int = LARGE_FOREST.max_bins,
) -> None:
    """Train and validate a random forest, and record the run in the experiment log."""
    settings = ForestSettings(trees, depth, bins)
    run_experiment(read_table(spark, table), ExperimentLog(spark, log), name, settings)


def score(spark: SparkSession, model: str, offers: str, out: str) -> None:
    """Score a table of offers with a saved model."""
    score_to_table(read_table(spark, offers), PurchaseModel.load(spark, model), out)


def best(spark: SparkSession, log: str, offers: str, out: str) -> None:
    """Score a table of offers with the model from the best run in the experiment log."""
    score_with_best_run(read_table(spark, offers), ExperimentLog(spark, log), out)


def refresh(spark: SparkSession, history: str, wave: str, model: str) -> None:
    """Retrain with a curated wave and replace the saved model if the new one performs better."""
    refresh_model(read_table(spark, history), read_table(spark, wave), model)


def stream(
    spark: SparkSession,
    folder: str,
    out: str,
    name: str,
    interval: str = "",
    max_files: int = 1,
    sep: str = ",",
) -> None:
    """Stream CSV files into a table; without an interval, stop once all files are processed."""
    offers = csv_stream(spark, folder, max_files=max_files, sep=sep)
    await_termination(
        start_live_table(offers, Target.under(out, interval or None), name)
    )


def intake(
    spark: SparkSession,
    folder: str,
    out: str,
    name: str,
    interval: str = "",
    sep: str = ",",
) -> None:
    """Like stream, but quarantine invalid lines and report line counts per file."""
    job = ValidatedIngestion(Target.under(out, interval or None))
    await_termination(job.start(line_stream(spark, folder), name, sep))
    job.account(spark).show(truncate=60)


def query(spark: SparkSession, name: str, data_dir: str, out: str = "") -> None:
    """Run a predefined query, such as spend_by_channel, and show or write its result."""
    queries = queries_by_name()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if out:
        write_table(result_df, out)
    else:
        result_df.show(truncate=60)


_COMMANDS = (
    *(check, ingest, load, merge, correct, report, daily),
    *(train, experiment, score, best, refresh),
    *(stream, intake, query),
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function and an option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(prog="offermill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=parameter.annotation,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("offermill").setLevel(logging.INFO)
    options.pop("command")(get_session(), **options)
