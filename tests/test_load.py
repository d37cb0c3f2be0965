"""Tests for feed merging, curation and the jobs that publish the curated data."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from offermill.operators.curation import curate
from offermill.operators.feeds import FeedError, check_merge, merge_feeds
from offermill.plans.daily import FULL_REPORT_SCHEMA, DailyLocations, run_day
from offermill.plans.load import LoadAudit, correct_results, merge_wave, publish_wave
from offermill.queries import publishing, reports
from offermill.queries.inputs import WAVE_TABLES, load, load_wave, table_path
from offermill.schemas import CURATED_SCHEMA
from offermill.sources.csv_files import read_csv
from offermill.sources.tables import publish_table, read_table, write_table
from tests.shop import write_tables
from tests.support import assert_same_rows, with_failing_tasks


def offer(customer, previous_spend=10.0, place="Urban", code=None):
    return customer, "never", previous_spend, 0, 1, place, 0, "Web", 5, code


@pytest.fixture(scope="module")
def wave_dir(tmp_path_factory):
    morning = datetime(2025, 9, 1, 8)
    evening = datetime(2025, 9, 1, 20)
    tables = {
        "web_offers": [
            offer(1, 10.2),
            offer(2, place="Suburbs"),
            offer(3, code=1),
            offer(None),
        ],
        "app_offers": [
            offer(1, 10.4),
            offer(2, place="Suburban"),
            offer(3, code="01"),
            offer(4),
        ],
        "offer_results": [
            (1, 1, 7.5),
            (1, 1, 8.4),
            (4, 1, 3.0),
            (4, 0, 0.0),
            (None, 1, 9.0),
        ],
        "late_results": [(20, 4, 1, 5.0, morning, 2), (10, 4, None, None, evening, 1)],
    }
    return write_tables(tmp_path_factory.mktemp("wave"), tables)


def test_curate_deduplicates_rounded_amounts_but_not_spelling_or_mailing_code_variants(
    spark, wave_dir
):
    curated_df = curate(*load_wave(spark, wave_dir))
    assert curated_df.schema == CURATED_SCHEMA
    assert_same_rows(
        curated_df.select("customer", "customer_location", "conversion", "spend"),
        [
            (1, "Urban", 1, 8),
            *[(2, "Suburban", None, None), (3, "Urban", None, None)] * 2,
            (4, "Urban", 1, 3),
            (4, "Urban", 0, 0),
            (None, "Urban", None, None),
        ],
    )


def test_publish_wave_returns_audit_metrics(spark, wave_dir, tmp_path):
    audit = publish_wave(*load_wave(spark, wave_dir), str(tmp_path), "audited_wave")
    assert audit == LoadAudit(
        8, duplicates_removed=3, published_rows=8, dm_null_share=0.75
    )


def test_invalid_feeds_fail_before_writing(spark, wave_dir, tmp_path):
    web_df, app_df, results_df = load_wave(spark, wave_dir)
    invalid_feeds = {
        "lacks channel": (
            web_df,
            app_df.withColumnRenamed("channel", "medium"),
            results_df,
        ),
        "lacks spend": (web_df, app_df, results_df.drop("spend")),
        "column counts": (web_df.withColumn("extra", web_df.mens), app_df, results_df),
    }
    for expected_error, feeds in invalid_feeds.items():
        with pytest.raises(FeedError, match=expected_error):
            publish_wave(*feeds, str(tmp_path), "never_published")
    assert not list(tmp_path.iterdir())
    with pytest.raises(FeedError, match="lost or gained"):
        check_merge(web_df, app_df, merge_feeds(web_df, app_df).dropna())


def test_publish_wave_resolves_columns_by_name(spark, wave_dir, tmp_path):
    web_df, app_df, results_df = load_wave(spark, wave_dir)
    publish_wave(
        web_df,
        app_df.select(app_df.columns[::-1]),
        results_df,
        str(tmp_path),
        "reordered_wave",
    )
    assert_same_rows(spark.table("reordered_wave"), curate(web_df, app_df, results_df))


def test_curate_accepts_varying_inferred_column_types(spark, wave_dir):
    web_df, app_df, results_df = load_wave(spark, wave_dir)
    recast_feeds = (
        web_df.withColumn("customer", web_df.customer.cast("int")),
        app_df.withColumn("previous_spend", app_df.previous_spend.cast("string")),
        results_df.withColumn("customer_id", results_df.customer_id.cast("int")),
    )
    assert_same_rows(curate(*recast_feeds), curate(web_df, app_df, results_df))


def test_daily_job_resumes_after_publish_without_rereading_feeds(
    spark, wave_dir, tmp_path
):
    feed_paths = [table_path(wave_dir, name) for name in WAVE_TABLES]
    locations = DailyLocations(
        *feed_paths, f"{tmp_path}/table", "daily_wave", f"{tmp_path}/report"
    )
    run_day(spark, locations, "2025/09/01", publish_only=True)
    assert not (tmp_path / "report").exists()

    missing_feed_locations = replace(locations, web=f"{tmp_path}/gone")
    run_day(spark, missing_feed_locations, "2025/09/01")
    assert_same_rows(
        read_csv(spark, locations.report, FULL_REPORT_SCHEMA), [(5, 2, 5.5)]
    )
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        run_day(spark, missing_feed_locations, "2025/09/02")


def test_merge_wave_is_idempotent_and_preserves_table_on_failure(
    spark, odd_dir, tmp_path
):
    path = str(tmp_path)
    wave_df = curate(*load_wave(spark, odd_dir))
    publish_table(load(spark, odd_dir, "campaign_history"), path, "merged_waves")
    merge_wave(wave_df, path, "merged_waves")
    first_merge_rows = read_table(spark, path).collect()
    merge_wave(wave_df, path, "merged_waves")
    with pytest.raises(PySparkException, match="made-up failure"):
        merge_wave(with_failing_tasks(wave_df), path, "merged_waves")
    assert_same_rows(spark.table("merged_waves"), first_merge_rows)


def test_merge_wave_preserves_file_format_and_partitioning(spark, wave_dir, tmp_path):
    path = str(tmp_path)
    wave_df = curate(*load_wave(spark, wave_dir))
    publish_table(
        wave_df.replace(5, 10, "campaign"), path, "laid_out", "orc", ["campaign"]
    )
    merge_wave(wave_df, path, "laid_out")
    merged_df = read_table(spark, path)
    assert merged_df.schema == CURATED_SCHEMA and spark.table("laid_out").count() == 16
    assert {(file.split("/")[-2], file[-3:]) for file in merged_df.inputFiles()} == {
        ("campaign=5", "orc"),
        ("campaign=10", "orc"),
    }


def test_correct_results_is_idempotent_and_applies_latest_correction_even_if_null(
    spark, wave_dir, tmp_path
):
    path = str(tmp_path)
    write_table(load(spark, wave_dir, "offer_results"), path)
    for _ in range(2):
        correct_results(load(spark, wave_dir, "late_results"), path)
        assert_same_rows(
            read_table(spark, path).select(
                "customer_id", "conversion", "spend", "correction_id"
            ),
            [(1, 1, 8, None), (1, 1, 8, None), (None, 1, 9, None), (4, None, None, 10)],
        )


def test_late_arriving_older_correction_does_not_overwrite_newer(
    spark, wave_dir, tmp_path
):
    path = str(tmp_path)
    corrections_df = load(spark, wave_dir, "late_results")
    write_table(load(spark, wave_dir, "offer_results"), path)
    for delivery in (1, 2):
        correct_results(
            corrections_df.filter(corrections_df.delivery == delivery), path
        )
    corrected_df = read_table(spark, path).filter("customer_id = 4")
    assert_same_rows(corrected_df.select("correction_id"), [(10,)])


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (publishing.merge_feeds_sorted, "customer"),
        (reports.spend_by_channel, "spend"),
        (reports.spend_by_campaign, "spend"),
    ],
)
def test_results_are_sorted_ascending_with_nulls_first(spark, odd_dir, query, column):
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert values == sorted(values, key=lambda value: (value is not None, value or 0))
