"""Tests for the corpus pipeline, using the small corpus with injected test documents."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from offermill.sources.workspace import checkpoint_to_parquet


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    corpus = pq.read_table(f"{small_dir}/documents.parquet")
    words = " ".join(
        corpus.filter(pc.field("lang") == "en")["text"].to_pylist()
    ).split()
    clean_text = " ".join(random.Random(0).sample(words, 300))
    # Synthetic data: a clean text, its exact and near duplicates, and texts without letters.
    texts = [clean_text, clean_text.replace(" ", "\n"), clean_text + " and more"]
    injected_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([*texts, "1 2", None], 9_000)
    ]
    table = pa.concat_tables(
        [corpus, pa.Table.from_pylist(injected_rows, corpus.schema)]
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    stage_dfs = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_parquet(stage(spark, stage_dfs[-1], str(tmp_path)))
        )
    ids_by_stage = [
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert [sum(doc_id >= 9_000 for doc_id in ids) for ids in ids_by_stage[:4]] == [
        5,
        3,
        2,
        1,
    ]
    assert ids_by_stage[1][: len(corpus)] == ids_by_stage[0][: len(corpus)]
    assert ids_by_stage[2][-2:] == [9_000, 9_002]
    assert (
        set(ids_by_stage[4]) < set(ids_by_stage[3])
        and ids_by_stage[4].count(9_000) == 3
    )
    assert ids_by_stage[5] == ids_by_stage[4]


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
