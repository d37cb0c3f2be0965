"""Tests for streaming jobs: triggers, restarts, input replay and read consistency."""

from datetime import datetime
from functools import partial
from os import utime

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from offermill.operators.feeds import FeedError
from offermill.operators.upsert import CORRECTION_KEY, CORRECTION_ORDER
from offermill.plans import live
from offermill.plans.intake import QUARANTINE, ValidatedIngestion
from offermill.plans.load import correct_results, load_new_results
from offermill.queries.inputs import load
from offermill.queries.live import stream_campaign_counts
from offermill.session import create_small_dataframe
from offermill.sources import folders
from offermill.sources.tables import (
    TableWriter,
    read_table,
    register_table,
    list_versions,
)
from offermill.streaming import transforms
from offermill.streaming.keyed_table import KeyedTable
from offermill.streaming.replay import Replay
from offermill.streaming.sinks import Target, await_termination, read_snapshot
from offermill.streaming.sources import csv_stream, line_stream
from tests.support import assert_same_rows, with_failing_tasks, write_lines


def line(customer, location="Urban"):
    return f"{customer},never,10.5,0,1,{location},0,Web,5,1,20.4"


def test_processes_one_completed_file_per_trigger(spark, tmp_path):
    write_lines(tmp_path / "in" / "upload-part-2.csv", line(9))
    for i in range(3):
        folder = write_lines(tmp_path / "in" / f"part-{i}.csv", line(i), line(i))
    target = Target.under(str(tmp_path / "job"))
    await_termination(live.start_row_count(csv_stream(spark, folder), target))
    counts = [
        spark.read.parquet(version).first()[0]
        for version in list_versions(spark, target.path)
    ]
    assert counts == [6, 4, 2]


def test_batch_readers_do_not_see_uncommitted_files(spark, tmp_path):
    folder = write_lines(tmp_path / "in" / "part-0.csv", line(1))
    target = Target.under(str(tmp_path / "job"))
    await_termination(
        live.start_live_table(csv_stream(spark, folder), target, "committed_only")
    )
    (committed_file,) = (tmp_path / "job" / "output").glob("part-*")
    committed_file.with_name("part-of-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert read_snapshot(spark, "committed_only").count() == 1


def test_deduplication_state_persists_across_restarts(spark, tmp_path):
    target = Target.under(str(tmp_path / "job"))
    for i, locations in enumerate(
        [["Urban", "Suburbs"], ["Urban", "Suburbs", "Suburban"]]
    ):
        folder = write_lines(
            tmp_path / "in" / f"part-{i}", *(line(1, loc) for loc in locations)
        )
        await_termination(
            live.start_clean_table(csv_stream(spark, folder), target, "cleaned_live")
        )
    locations = read_snapshot(spark, "cleaned_live").select("customer_location")
    assert_same_rows(locations, [("Urban",), ("Suburban",), ("Suburban",)])


def test_result_file_with_old_mtime_is_loaded_exactly_once(spark, tmp_path):
    target = Target.under(str(tmp_path / "job"))
    folder = write_lines(tmp_path / "in" / "today.csv", "header", "1,1,5")
    load_new_results(spark, folder, target, "dated_results")
    write_lines(tmp_path / "in" / "last year.csv", "header", "2,0,0")
    utime(tmp_path / "in" / "last year.csv", (1e9, 1e9))
    for _ in range(2):
        load_new_results(spark, folder, target, "dated_results")
    loaded_df = read_snapshot(spark, "dated_results")
    assert_same_rows(loaded_df, [("today.csv", 1, 1, 5), ("last year.csv", 2, 0, 0)])


@pytest.mark.parametrize(
    ("start", "read", "batch_version"),
    [
        (
            live.start_customer_totals,
            live.read_customer_totals,
            transforms.customer_totals,
        ),
        (
            live.start_pending_outcomes,
            live.read_pending_outcomes,
            transforms.pending_outcomes,
        ),
    ],
)
def test_micro_batch_retry_after_post_write_failure_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, start, read, batch_version
):
    offers_df = load(spark, odd_dir, "offer_stream")
    target = Target.under(str(tmp_path / "job"))
    replay = Replay(offers_df, str(tmp_path / "replay"))
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, batch_df):
        original_upsert(table, batch_df)
        raise OSError("made-up failure")

    for _ in replay.lots(2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_and_fail)
            await_termination(start(replay.stream(), target))
        await_termination(start(replay.stream(), target))
    assert_same_rows(read(spark, target.path), batch_version(offers_df))


@pytest.mark.parametrize(("rewrite_share", "stored_versions"), [(0.1, 4), (100, 1)])
def test_keyed_table_returns_same_rows_with_or_without_compaction(
    spark, tmp_path, rewrite_share, stored_versions
):
    table = KeyedTable(str(tmp_path), ["key"], ["at"], rewrite_share)
    day1 = datetime(2025, 1, 1)
    day2 = datetime(2025, 1, 2)
    updates = [(1, day2, None), (3, day1, "inserted")]
    for rows in (
        [(1, day1, "old"), (None, day2, "kept")],
        updates,
        [(None, day1, "stale")],
        updates,
    ):
        batch_df = create_small_dataframe(
            spark, rows, "key int, at timestamp_ntz, value string"
        )
        table.upsert(batch_df)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(with_failing_tasks(batch_df))
    current_df = read_table(spark, table.path).drop("at")
    assert_same_rows(current_df, [(1, None), (None, "kept"), (3, "inserted")])
    assert len(list(list_versions(spark, table.path))) == stored_versions


def test_keyed_table_readers_and_writers_see_uncompacted_changes(spark, tmp_path):
    def make_corrections(num_customers, correction_id):
        return spark.range(num_customers).selectExpr(
            "id AS customer_id",
            "timestamp_ntz'2025-01-01' AS reported_at",
            f"{correction_id}L AS correction_id",
            "1 AS conversion",
            "decimal(5) AS spend",
        )

    path = str(tmp_path)
    table = KeyedTable(path, CORRECTION_KEY, CORRECTION_ORDER)
    table.upsert(make_corrections(100_000, 1))
    table.upsert(make_corrections(10, 2))
    assert len(list(list_versions(spark, path))) == 1
    assert read_table(spark, path).count() == 100_000
    with pytest.raises(ValueError, match="live changes"):
        register_table(spark, "would_be_stale", path)

    correct_results(make_corrections(3, 3), path)
    table.upsert(make_corrections(1, 4))
    counts_df = live.read_current_results(spark, path).groupBy("correction_id").count()
    assert_same_rows(counts_df, [(1, 99_990), (2, 7), (3, 2), (4, 1)])


def test_writers_do_not_list_versions_after_first_write(spark, tmp_path, monkeypatch):
    writer = TableWriter(f"{tmp_path}/a")
    keyed_table = KeyedTable(f"{tmp_path}/b", ["id"], ["at"])
    df = spark.range(2).selectExpr("id", "1 AS at")
    listed_paths = set()
    names_in = folders.names_in

    def names_in_spy(session, folder, *pattern):
        listed_paths.add(folder)
        return names_in(session, folder, *pattern)

    for _ in range(3):
        writer.write(df)
        keyed_table.upsert(df)
        monkeypatch.setattr(folders, "names_in", names_in_spy)
    assert not listed_paths & {writer.path, keyed_table.path}


@pytest.mark.parametrize("sep", [",", "\t"])
def test_ingestion_reconciles_line_counts_after_failure(
    spark, tmp_path, monkeypatch, sep
):
    # The malformed lines are synthetic.
    malformed_lines = [line("n/a"), line(3) + ",", ",,"]
    lines = [
        text.replace(",", sep)
        for text in [line(1), line(1), "," * 10, " ", *malformed_lines]
    ]
    folder = write_lines(tmp_path / "in" / "part-0", *lines)
    ingestion = ValidatedIngestion(Target.under(f"{tmp_path}/job"))
    table_name = f"checked_{ord(sep)}"
    original_move = folders.move

    def move_and_fail(*args):
        original_move(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "move", move_and_fail)
        await_termination(ingestion.start(line_stream(spark, folder), table_name, sep))
    write_lines(tmp_path / "in" / "part-1", "")
    await_termination(ingestion.start(line_stream(spark, folder), table_name, sep))

    expected = [("part-0", 1, 2, 1, 3, 2, 40), ("part-1", 1, 0, 0, 0, 0, None)]
    assert_same_rows(ingestion.account(spark), expected)
    assert_same_rows(
        read_snapshot(spark, table_name).select("customer"), [(1,), (1,), (None,)]
    )
    assert_same_rows(
        ingestion.read(spark, QUARANTINE).select("line_text"), zip(lines[-3:])
    )
    read_snapshot(spark, table_name).write.parquet(
        f"{ingestion.target.path}/rows/stray"
    )
    with pytest.raises(FeedError, match="part-0"):
        ingestion.account(spark)


def test_replaying_corrections_with_new_checkpoint_is_idempotent(
    spark, odd_dir, tmp_path
):
    corrections_df = load(spark, odd_dir, "late_results")
    path = str(tmp_path / "table")
    snapshots = []
    for run, source_df in enumerate(
        [corrections_df, corrections_df.filter("delivery = 1")]
    ):
        target = Target(path, f"{tmp_path}/checkpoint-{run}")
        start = partial(live.start_result_upserts, target=target)
        Replay(source_df, f"{tmp_path}/replay-{run}").run(start, lots=1)
        snapshots.append(live.read_current_results(spark, path).collect())
    assert_same_rows(*snapshots)


def test_frequent_duplicates_are_reduced_before_stateful_deduplication(spark, tmp_path):
    folder = write_lines(tmp_path / "in" / "part-0", *[line(1)] * 30_000, line(2))
    target = Target.under(str(tmp_path / "job"))
    query = live.start_clean_table(csv_stream(spark, folder), target, "often_resent")
    await_termination(query)
    assert read_snapshot(spark, "often_resent").count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_campaigns_are_sorted_by_responses_descending(spark, odd_dir):
    responses = [
        row.responses for row in stream_campaign_counts(spark, odd_dir).collect()
    ]
    assert responses == sorted(responses, reverse=True)


def test_starting_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    offers_df = csv_stream(spark, write_lines(tmp_path / "in" / "part-0", line(1)))
    await_termination(
        live.start_clean_table(
            offers_df, Target.under(f"{tmp_path}/a"), "settings_probe"
        )
    )
    await_termination(live.start_row_count(offers_df, Target.under(f"{tmp_path}/b")))
    assert spark.conf.getAll == original_conf


def test_rejects_table_name_registered_to_another_path(spark, tmp_path):
    offers_df = csv_stream(spark, write_lines(tmp_path / "in" / "part-0", line(1)))
    await_termination(
        live.start_live_table(offers_df, Target.under(f"{tmp_path}/a b"), "taken_name")
    )
    await_termination(
        live.start_live_table(offers_df, Target.under(f"{tmp_path}/a b"), "taken_name")
    )
    with pytest.raises(ValueError, match="taken_name"):
        live.start_live_table(offers_df, Target.under(f"{tmp_path}/c"), "taken_name")


def test_rejects_checkpoint_inside_table_path():
    with pytest.raises(ValueError, match="outside"):
        Target("/tables/live", "/tables/live/checkpoint")
    assert Target("/tables/live", "/tables/live-checkpoint")
