"""Tests for source mixing: knapsack vs. brute force, hand-computed targets and determinism."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offermill.llm.knapsack import fit_budget, fit_target
from offermill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from offermill.llm.queries import source_mix
from offermill.session import create_small_dataframe
from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), max_size=4),
    st.integers(0, 400),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    subset_sums = {
        np.dot(choice, lengths)
        for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(100, 3_000)
    counts = 10**13 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_upsampling_is_uneven_only_when_large_document_requires_it():
    lengths = np.array([10, 900])
    counts = np.array([10, 1])
    assert fit_target(lengths, counts, 1_050, max_repeats=3).tolist() == [15, 1]
    assert fit_target(lengths, counts, 1_250, max_repeats=3).tolist() == [30, 1]


def test_weights_are_assigned_cyclically_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "B", "￿", "b"]
    sources_df = create_small_dataframe(
        spark, [(source,) for source in sources], "source string"
    )
    expected = [("B", 5.0), ("b", 2.0), ("￿", 1.0), ("😀", 5.0), (None, 2.0)]
    assert_same_rows(assign_cyclic_weights(sources_df, (5, 2, 1)), expected)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Budget is 100 words. Capping a at 6 raises b to 37.6, so b is capped at 30, leaving 64.
    rows = [(1, "a", "w w"), (2, "b", "w " * 10), (3, "c", None), (4, "c", " \n")]
    rows += [(10 + i, "c", "w") for i in range(58)] + [(None, None, "w\t" * 15)] * 2
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    docs_df = docs_df.selectExpr(
        "*", "0 AS size", "9 AS copies", "map(1, 2) AS `document.a`"
    )
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1, 2)))
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [("a", 2, 6.0, 6), ("b", 10, 30.0, 30), ("c", 58, 64 / 3, 21)]
    assert_same_rows(totals_df, [*expected, (None, 30, 128 / 3, 30)])

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    counts = Counter((row.source, row.copies) for row in mixed_df.collect())
    assert counts == {("a", 9): 3, ("b", 9): 3, ("c", 9): 21, (None, 9): 2}


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "IF(id < 2000, 'hot', 'other') AS source"
    )
    weights_df = create_small_dataframe(
        spark, [("hot", 1.0)], "source string, weight double"
    )

    def sample_doc_ids(df, seed):
        plan_df = plan_mix(df, weights_df, budget_share=0.1, size=F.lit(7), seed=seed)
        return {row.doc_id for row in plan_df.filter("copies > 0").collect()}

    baseline_ids = sample_doc_ids(docs_df, 1)
    assert len(baseline_ids) == 300 and max(baseline_ids) < 2_000
    assert (
        sample_doc_ids(docs_df.repartition(5), 1)
        == baseline_ids
        != sample_doc_ids(docs_df, 2)
    )


def test_plan_handles_empty_input_empty_text_and_very_long_text(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "a", ""), (2, "a", "w " * 500_000)], DOCUMENTS_SCHEMA
    )
    plan_dfs = [
        plan_mix(df, assign_cyclic_weights(df, (1,)))
        for df in map(docs_df.limit, range(3))
    ]
    selected_sizes = [
        sorted(row.taken for row in plan_df.collect()) for plan_df in plan_dfs
    ]
    assert selected_sizes == [[], [0], [0, 500_000]]


def test_query_minimises_target_error_without_splitting_documents(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents")
    results = source_mix(spark, medium_dir).collect()
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in rows}
    assert {row.doc_id: row.size for row in results} == sizes
    targets = {row.source: row.target for row in results}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(
        row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in results
    )
    for source, target in targets.items():
        source_rows = [row for row in results if row.source == source]
        subset_sums = {0}
        for row in source_rows:
            subset_sums |= {total + row.size for total in subset_sums}
        min_error = min(
            abs(total - round(target) % source_rows[0].source_size)
            for total in subset_sums
        )
        assert abs(sum(row.taken for row in source_rows) - round(target)) == min_error
