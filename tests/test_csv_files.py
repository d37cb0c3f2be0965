"""Tests for reading landed CSV files, writing reports and exports, and archiving raw lines."""

from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from offermill.plans.load import (
    load_by_header,
    load_new_results,
    load_with_quarantine,
    read_inferred,
)
from offermill.queries.ingest import csv_scan_inferred, ingest_web_feed
from offermill.schemas import FEEDS, RESULT_FEED_SCHEMA
from offermill.session import create_small_dataframe
from offermill.sources.archive import archive_feeds, restore_feeds
from offermill.sources.csv_files import read_csv, read_feed, write_csv
from offermill.sources.tables import read_table
from offermill.streaming.sinks import Target, read_snapshot
from tests.support import (
    assert_same_rows,
    with_failing_tasks,
    spark_setting,
    write_lines,
)

LINES_SCHEMA = "feed string, file_name string, line_no long, line_text string"


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    # The malformed lines are synthetic test data.
    input_dir = write_lines(
        tmp_path / "a.csv", "ANY;HEADER", "1;n/a;2.5", "  ", "2", "3;1;;extra"
    )
    df = read_feed(spark, input_dir, RESULT_FEED_SCHEMA, sep=";")
    assert df.schema == RESULT_FEED_SCHEMA
    assert_same_rows(df, [(1, None, 3), (2, None, None), (3, 1, None)])


def test_malformed_lines_yield_one_row_each_in_batch_and_streaming(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "head\rer\r",
        "1,1,5\r",
        "2,0\r1,6",
        '3,"\r",7',
        "4,1,8" + ",x" * 21_000,
        "\r",
    ]
    expected = [(1, 1, 5), (2, None, 6), (3, None, 7), (4, 1, 8)]
    input_dir = write_lines(tmp_path / "in" / "a.csv", *lines)
    assert_same_rows(read_feed(spark, input_dir, RESULT_FEED_SCHEMA), expected)
    load_new_results(spark, input_dir, Target.under(f"{tmp_path}/job"), "odd_lines")
    assert_same_rows(read_snapshot(spark, "odd_lines").drop("file_name"), expected)


def test_files_with_unknown_schema_map_columns_by_header(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", "ID;price;;id", "1;-0.0;x;9;extra", "", "01;0")
    write_lines(tmp_path / "in/older/a.csv", "price;a.b;id", '2.5;"p;q";3000000000')
    input_dir = write_lines(tmp_path / "in/headless.csv", " ", "7;7")
    assert_same_rows(
        load_by_header(spark, input_dir, f"{tmp_path}/table", sep=";"),
        [
            ("_c2", "string", 3, 1, 1),
            ("a.b", "string", 3, 1, 1),
            ("id", "bigint", 3, 3, 2),
            ("price", "double", 3, 3, 2),
        ],
    )
    expected = [
        ("x", None, 1, 0.0),
        (None, None, 1, 0.0),
        (None, "p;q", 3_000_000_000, 2.5),
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/table"), expected)


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    header = FEEDS["web"].header
    write_lines(tmp_path / "a.csv", header, "1,2024-01-02,5,0,1,Urban,0,Web,5,")
    write_lines(
        tmp_path / "b.csv", header, "3000000000,2024-01-03,5.25,1,?,Rural,1,App,10,"
    )
    df = read_inferred(spark, "web", str(tmp_path))
    expected_types = "bigint string double int string string int string int string"
    assert [dtype for _, dtype in df.dtypes] == expected_types.split()
    assert_same_rows(
        df.select("customer", "last_purchase", "previous_spend", "womens"),
        [(1, "2024-01-02", 5.0, "1"), (3_000_000_000, "2024-01-03", 5.25, "?")],
    )


def test_inferred_and_explicit_schemas_read_same_rows(spark, odd_dir):
    string_columns = ["last_purchase", "customer_location", "channel"]
    inferred_df = csv_scan_inferred(spark, odd_dir)
    explicit_df = ingest_web_feed(spark, odd_dir)
    assert_same_rows(
        inferred_df.select(string_columns), explicit_df.select(string_columns)
    )


@pytest.mark.parametrize(("sep", "header"), [("\t", True), (",", False)])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, sep, header):
    tokens = [" ", "\t", ",", '"', "\\", "\n", "\r", "\0", "#", "é", "null"]
    texts = [
        "".join(parts) for size in (1, 2, 3) for parts in product(tokens, repeat=size)
    ]
    schema = "first string, number int, last string"
    rows = [
        (None, None, None),
        *((text, 1, text) for text in texts),
        (None, None, None),
    ]
    output_dir = str(tmp_path / "export")
    write_csv(create_small_dataframe(spark, rows, schema), output_dir, header, sep)
    assert_same_rows(read_csv(spark, output_dir, schema, header, sep), rows)


def test_overwrite_requires_replace_flag_and_successful_write(spark, tmp_path):
    output_dir = str(tmp_path / "report")
    write_csv(spark.range(1), output_dir)
    with pytest.raises(FileExistsError):
        write_csv(spark.range(2), output_dir)
    with pytest.raises(PySparkException, match="made-up failure"):
        write_csv(with_failing_tasks(spark.range(3)), output_dir, replace=True)
    assert_same_rows(read_csv(spark, output_dir), [("0",)])

    write_csv(spark.range(5, 7), output_dir, replace=True)
    assert_same_rows(spark.read.csv(output_dir), [("5",), ("6",)])
    (backup_dir,) = tmp_path.glob("_report.editions/*-replaced")
    assert_same_rows(read_csv(spark, str(backup_dir)), [("0",)])


def test_archived_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 401)]
    write_lines(tmp_path / "big file+1.csv", *lines)
    write_lines(tmp_path / "small.csv", "", "only")
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", 512):
        archived = archive_feeds(spark, {"web": str(tmp_path)})
    expected = [
        ("web", "big file+1.csv", line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
    expected += [("web", "small.csv", 1, ""), ("web", "small.csv", 2, "only")]
    assert_same_rows(archived, expected)


def test_restore_splits_large_file_into_ordered_parts_with_headers(spark, tmp_path):
    lines = ["ID,BOUGHT,PAID", *(f"{customer_id},1,5" for customer_id in range(24))]
    rows = [
        ("results", "big.csv", line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]
    archive = create_small_dataframe(spark, rows[::-1], LINES_SCHEMA)
    output_dir = restore_feeds(
        archive, f"{tmp_path}/out", ["results"], lines_per_part=10
    )["results"]
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("*/*/part-*"))
    ]
    assert [part[0] for part in parts] == [lines[0]] * 3
    assert [line for part in parts for line in part[1:]] == lines[1:]


def test_strict_load_routes_each_record_to_exactly_one_table(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ["header", "1,1,9.5", "1,1,9.5", ",,", "", "2,yes,x", "3,1"]
    rows = [
        ("results", "a.csv", line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]
    counts = load_with_quarantine(
        create_small_dataframe(spark, rows, LINES_SCHEMA), str(tmp_path)
    )
    assert counts == {"web": 0, "app": 0, "results": 3, "quarantine": 2}
    assert_same_rows(
        read_table(spark, f"{tmp_path}/results"),
        [(1, 1, Decimal(10)), (1, 1, Decimal(10)), (None, None, None)],
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/quarantine").select(
            "line_no", "reason", "bad_column"
        ),
        [(6, "bad_number", "conversion"), (7, "field_count", None)],
    )
