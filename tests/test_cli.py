"""End-to-end CLI tests, from raw files to reports and scores."""

import pytest

from offermill.cli import main
from offermill.ml.experiments import ExperimentLog
from offermill.queries.inputs import table_path
from offermill.schemas import FEEDS
from offermill.sources.tables import read_table, write_table
from tests.support import assert_same_rows, write_lines


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("sep", [",", "\t"])
def test_validates_loads_and_reports_on_csv_files(spark, tmp_path, sep):
    lines = {
        "web": ["1,never,5.5,0,1,Suburbs,0,Web,10,", "too,short"],
        "app": ["2,never,0,1,0,Urban,1,App,10,A"],
        "results": ["1,1,10.2", "2,1,20.5"],
    }
    csv_by_feed = {
        feed: "\n".join([FEEDS[feed].header, *lines[feed]]) for feed in lines
    }
    feed_paths = {
        feed: write_lines(tmp_path / feed / "today.csv", text.replace(",", sep))
        for feed, text in csv_by_feed.items()
    }
    run("check", **feed_paths, out=tmp_path / "checks", sep=sep)
    assert all(
        row.header_ok
        for row in read_table(spark, f"{tmp_path}/checks/layout").collect()
    )
    run("ingest", folder=feed_paths["results"], table=tmp_path / "ingested", sep=sep)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/ingested"), [(1, 1, 10.2), (1, 2, 20.5)]
    )
    run("load", **feed_paths, table=tmp_path / "table", name="cli_campaigns", sep=sep)
    run("report", table=tmp_path / "table", out=tmp_path / "report")
    quarantine = read_table(spark, f"{tmp_path}/checks/quarantine")
    assert_same_rows(
        quarantine, [("web", "today.csv", 3, "field_count", None, f"too{sep}short")]
    )
    assert_same_rows(spark.read.csv(f"{tmp_path}/report"), [("10", "15.5000")])


def test_publishes_merges_and_corrects_feed_tables(spark, small_dir, tmp_path):
    tables = {"web": "web_offers", "app": "app_offers", "results": "offer_results"}
    feed_paths = {feed: table_path(small_dir, table) for feed, table in tables.items()}
    target_options = {"table": tmp_path / "table", "name": "cli_daily"}
    run(
        "daily",
        **feed_paths,
        **target_options,
        out=tmp_path / "report",
        run_id="monday",
    )
    rows_before_merge = spark.table("cli_daily").collect()
    run("merge", **feed_paths, **target_options)
    assert_same_rows(spark.table("cli_daily"), rows_before_merge)

    write_table(read_table(spark, feed_paths["results"]), f"{tmp_path}/results")
    corrections_path = table_path(small_dir, "late_results")
    run(
        "correct",
        corrections=corrections_path,
        table=tmp_path / "results",
        name="cli_results",
    )
    assert not spark.table("cli_results").dropna(subset="correction_id").isEmpty()


def test_tracks_saves_and_scores_with_model(spark, small_dir, tmp_path):
    history_path = table_path(small_dir, "campaign_history")
    offers_path = table_path(small_dir, "app_offers")
    run(
        "experiment",
        table=history_path,
        log=tmp_path / "log",
        name="trial",
        trees=3,
        depth=2,
    )
    run("train", table=history_path, models=tmp_path, trees=3, depth=2)
    run(
        "score",
        model=tmp_path / "forest-3-2-10",
        offers=offers_path,
        out=tmp_path / "scores",
    )
    assert ExperimentLog(spark, f"{tmp_path}/log").runs().first().experiment == "trial"
    assert (
        read_table(spark, f"{tmp_path}/scores").count()
        == read_table(spark, offers_path).count()
    )
    run("best", log=tmp_path / "log", offers=offers_path, out=tmp_path / "best")
    score_dfs = [
        read_table(spark, f"{tmp_path}/{output_dir}")
        for output_dir in ("best", "scores")
    ]
    assert_same_rows(*(df.select("probability") for df in score_dfs))


def test_streams_incoming_files_to_table(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "part-0.csv", "1,never,1.5,0,1,Suburbs,0,Web,5,1,2.4"
    )
    run("stream", folder=input_dir, out=tmp_path / "job", name="cli_live")
    assert_same_rows(
        spark.table("cli_live"), [(1, "never", 2, 0, 1, "Suburbs", 0, "Web", 5, 1, 2)]
    )
    run("intake", folder=input_dir, out=tmp_path / "checked", name="cli_checked")
    assert_same_rows(
        spark.table("cli_checked").drop("file_name"), spark.table("cli_live")
    )


def test_query_prints_results(spark, small_dir, capsys):
    run("query", name="spend_by_channel", data_dir=small_dir)
    assert "Web" in capsys.readouterr().out


def test_unknown_query_lists_available_queries(spark, small_dir):
    with pytest.raises(
        SystemExit, match="no query load_history; choose from .*spend_by_channel"
    ):
        run("query", name="load_history", data_dir=small_dir)


def test_missing_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("report", table="somewhere")
    assert "--out" in capsys.readouterr().err
