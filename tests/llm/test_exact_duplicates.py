"""Tests for streaming exact deduplication: restarts, hash collisions and edge cases."""

import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from offermill.llm.exact_duplicates import DuplicateIndex, drop_exact_duplicates
from offermill.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_documents
from offermill.session import create_small_dataframe
from offermill.streaming.sinks import await_termination
from tests.support import assert_matches_sql, assert_same_rows


def write_documents(path, texts: dict[int, str | None]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}), path
    )


def test_state_persists_across_restarts_and_batch_replay_is_idempotent(spark, tmp_path):
    index = DuplicateIndex(str(tmp_path / "in box"), str(tmp_path / "index"))
    write_documents(tmp_path / "in box/monday 100%.parquet", {10: "a b", 11: "c"})
    await_termination(index.start(spark))
    write_documents(tmp_path / "in box/tuesday.parquet", {5: "a\n b", 20: "c", 21: "d"})
    await_termination(query := index.start(spark))
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    for part_file in list((tmp_path / "index/output").glob("part-*")):
        shutil.copy(part_file, part_file.with_name(f"again-{part_file.name}"))

    first_ids_df = index.decisions(spark).select("doc_id", "first_id")
    assert_same_rows(first_ids_df, [(10, 10), (11, 11), (5, 10), (20, 11), (21, 21)])
    expected = [(5, 5, 2), (10, 5, 2), (11, 11, 2), (20, 11, 2), (21, 21, 1)]
    groups_df = index.groups(spark).select("doc_id", "keep_id", "group_size", "kept")
    assert_same_rows(groups_df, [(*row, row[0] == row[1]) for row in expected])


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    texts = {doc_id: f"text {doc_id % 400}" for doc_id in range(800)}
    write_documents(tmp_path / "in/all.parquet", texts)
    index = DuplicateIndex(
        str(tmp_path / "in"), str(tmp_path / "index"), digest_bytes=1
    )
    await_termination(index.start(spark))
    expected = [
        (
            doc_id,
            doc_id % 400,
            2,
            doc_id < 400,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(index.groups(spark).drop("locator"), expected)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    long_text = "word " * 1_000_000
    texts = [None, "", " ", "\t\r\n", "a b", "a\x0b\x0cb", " a b", "a b "]
    texts += ["A b", "a\xa0b", "a\x85b"]
    texts += [long_text, long_text.replace(" ", "\n"), long_text + "x", " " * 500_000]
    write_documents(tmp_path / "documents.parquet", dict(enumerate(texts)))
    result_df = exact_duplicate_documents(spark, str(tmp_path))
    assert_matches_sql(result_df, EXACT_DUPLICATE_GROUPS_SQL, str(tmp_path))


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        ("p", 1, "a"),
        ("q", None, "b"),
        ("p", 1, "a"),
        ("r", None, "a"),
        ("s", 2, "a"),
    ]
    docs_df = create_small_dataframe(
        spark, rows, "locator string, doc_id long, text string"
    )
    assert_same_rows(drop_exact_duplicates(docs_df), rows[:2])
    assert drop_exact_duplicates(docs_df.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = exact_duplicate_documents(spark, medium_dir)
    assert_matches_sql(result_df, EXACT_DUPLICATE_GROUPS_SQL, medium_dir)
