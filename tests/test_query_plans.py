"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from offermill.operators.curation import curate
from offermill.operators.joins import HotKeys
from offermill.operators.spend import conversion_report
from offermill.operators.upsert import WAVE_KEY, upsert_by_key
from offermill.queries import audits, discounts, evaluation, features, ingest, reports
from offermill.queries.inputs import load_history, load_wave
from offermill.schemas import OFFER_FEED_SCHEMA
from offermill.streaming.transforms import StoredResults, curate_feeds
from tests.support import spark_setting


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            df.select("*").explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_conversion_report_prunes_columns_and_pushes_down_filter(
    spark, small_dir, plan_of
):
    plan = plan_of(conversion_report(load_history(spark, small_dir)))
    assert "EqualTo(conversion,1)" in plan
    assert "ReadSchema: struct<campaign:int,conversion:int,spend:decimal(10,0)>" in plan
    assert count_shuffles(plan) == 1


def test_curation_shuffles_unskewed_offers_once_and_salts_hot_keys(
    spark, small_dir, plan_of
):
    plan = plan_of(curate(*load_wave(spark, small_dir)))
    exchanges = re.findall(
        r"Exchange\nInput.*last_purchase.*\nArguments: \w+\((.*), \d+\)", plan
    )
    shuffle_keys = [re.sub(r"#\w+", "", exchange).split(", ") for exchange in exchanges]
    assert shuffle_keys == [
        ["customer"],
        OFFER_FEED_SCHEMA.names,
        ["customer", "_salt"],
    ]


def test_preview_avoids_global_sort(spark, small_dir, plan_of):
    plan = plan_of(reports.preview_rows(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


@pytest.mark.parametrize("query", [features.train_test_split, features.class_balance])
def test_random_sampling_does_not_shuffle(spark, small_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, small_dir))) == 0


def test_small_upsert_does_not_shuffle_target_table(spark, small_dir, plan_of):
    history = load_history(spark, small_dir)
    merged_df = upsert_by_key(history, history.where("customer % 100 = 0"), WAVE_KEY)
    assert count_shuffles(plan_of(merged_df)) == 0


def test_streaming_curation_avoids_results_shuffle_and_pre_deduplication_without_skew(
    spark, small_dir, plan_of, tmp_path
):
    web_df, app_df, results_df = load_wave(spark, small_dir)
    no_hot_keys = HotKeys(["customer"], slots=16, pieces={}, rows=0)
    stored = StoredResults.prepare(
        results_df, no_hot_keys, f"{tmp_path}/results", "bucketed_results"
    )
    plan = plan_of(curate_feeds(web_df, app_df, stored))
    assert "Bucketed: true" in plan and "InArrow" not in plan
    assert not re.search(r"Exchange\nInput.*conversion", plan)


def test_one_hot_encoding_does_not_shuffle(spark, small_dir, plan_of):
    assert count_shuffles(plan_of(features.one_hot_encode(spark, small_dir))) == 0


@pytest.mark.parametrize(
    "query",
    [
        reports.spend_by_dimension,
        discounts.discount_slices,
        discounts.discount_slice_combinations,
        ingest.feed_layout_check,
    ],
)
def test_breakdowns_scan_source_table_once(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "query",
    [
        audits.spelling_variants,
        audits.cross_feed_conflicts,
        audits.load_reconciliation,
        reports.report_bootstrap_interval,
        features.feature_drift,
        evaluation.auc_evaluate,
        evaluation.auc_approximate,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )
