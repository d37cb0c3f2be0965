"""Daily job: publish the wave, then refresh the CSV report from the published table."""

import logging
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from offermill.operators.spend import conversion_report
from offermill.plans.load import publish_wave
from offermill.schemas import AVERAGE_MONEY_TYPE
from offermill.sources import folders
from offermill.sources.csv_files import read_csv, write_csv
from offermill.sources.tables import read_table, register_table

log = logging.getLogger(__name__)

# The report has no header, so its readers need to know the schema.
FULL_REPORT_SCHEMA = StructType(
    [
        StructField("campaign", IntegerType()),
        StructField("conversions", LongType()),
        StructField("average_spend", AVERAGE_MONEY_TYPE),
    ]
)
SHORT_REPORT_SCHEMA = StructType(
    [FULL_REPORT_SCHEMA["campaign"], FULL_REPORT_SCHEMA["average_spend"]]
)


@dataclass(frozen=True)
class DailyLocations:
    """Locations of the daily job's three input feed tables, output table and report."""

    web: str
    app: str
    results: str
    table: str
    table_name: str
    report: str


def refresh_report(
    spark: SparkSession,
    table_path: str,
    report_folder: str,
    schema: StructType = SHORT_REPORT_SCHEMA,
) -> None:
    """Overwrite the headerless CSV report of average spend per conversion for each campaign."""
    report = conversion_report(read_table(spark, table_path))
    write_csv(report.select(schema.names), report_folder, replace=True)


def read_report(spark: SparkSession, report_folder: str) -> DataFrame:
    """Read the report without a schema, as string columns ``_c0``, ``_c1``, ..."""
    report = read_csv(spark, report_folder)
    # Spark cannot infer the column count from an empty report.
    return (
        report
        if report.columns
        else read_csv(spark, report_folder, "_c0 string, _c1 string")
    )


def run_day(
    spark: SparkSession,
    locations: DailyLocations,
    run_id: str,
    publish_only: bool = False,
) -> None:
    """Publish the curated table and refresh the report from it.

    ``run_id`` identifies the run, e.g. by date. If that run has already published, and then failed
    or used ``publish_only``, it resumes at the report step without reading the feeds.
    """
    marker_path = f"{locations.table}/_published_by/{quote(run_id, safe='')}"
    if folders.exists(spark, marker_path):
        log.info("run %s has already published %s", run_id, locations.table)
        register_table(spark, locations.table_name, locations.table)
    else:
        feeds = [
            read_table(spark, path)
            for path in (locations.web, locations.app, locations.results)
        ]
        publish_wave(*feeds, locations.table, locations.table_name)
        folders.create_marker_file(spark, marker_path)
    if not publish_only:
        refresh_report(spark, locations.table, locations.report, FULL_REPORT_SCHEMA)
