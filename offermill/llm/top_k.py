"""Exact top-k inner product search using cover trees over blocks of query and data vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from offermill.llm.cover_tree import CoverTree, DualTreeSearch
from offermill.sources.workspace import checkpoint_to_parquet

_MAX_TASKS = 100_000


def quantize_embeddings(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Quantize each x in ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a squared norm
    that would overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: scale * x.cast("double"))
    # Spark orders NaN above all numbers, and a null component makes the sum null.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    block_rows: int = 4_096,
    tile_trees: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize_embeddings``. They are hash-partitioned by id
    into blocks of about ``block_rows``, and each block is indexed once. A task searches up to
    ``tile_trees`` query trees against as many data trees, and emits ``k`` rows per query.

    Scores are exact, and ties go to the smaller id. Self-matches are excluded, and a query gets
    fewer rows if there are fewer candidates. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the smallest vector. The result is empty if either input is empty.
    """
    query_trees, num_query_blocks = _build_cover_trees(queries, block_rows)
    data_trees, num_data_blocks = _build_cover_trees(data, block_rows)
    num_query_groups = math.ceil(num_query_blocks / tile_trees)
    cores_per_query_group = (
        data.sparkSession.sparkContext.defaultParallelism // num_query_groups
    )
    num_data_groups = max(
        math.ceil(num_data_blocks / tile_trees),
        min(num_data_blocks, cores_per_query_group),
    )
    group_counts = {"query_lot": num_query_groups, "data_lot": num_data_groups}

    def group_by_tile(trees: DataFrame, group_key: str, other_key: str) -> GroupedData:
        other_group_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(group_counts[other_key] - 1))
        )
        replicated_df = trees.withColumn(
            group_key, F.col("block") % group_counts[group_key]
        ).withColumn(other_key, other_group_ids)
        return replicated_df.repartition(
            min(num_query_groups * num_data_groups, _MAX_TASKS), *group_counts
        ).groupBy(*group_counts)

    tiles = group_by_tile(query_trees, *group_counts).cogroup(
        group_by_tile(data_trees, *reversed(group_counts))
    )
    candidates = tiles.applyInArrow(
        lambda query_group, data_group: _search(query_group, data_group, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search(query_trees: pa.Table, data_trees: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    for query_tree in query_trees["tree"]:
        search = DualTreeSearch(CoverTree.from_bytes(query_tree.as_py()), k)
        for data_tree in data_trees["tree"]:
            search.visit(CoverTree.from_bytes(data_tree.as_py()))
        results.append(search.results())
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _build_cover_trees(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Build and checkpoint one cover tree per block, returning the trees and the block count."""
    vectors = checkpoint_to_parquet(vectors.select("vec_id", "vector").dropna())
    num_blocks = max(math.ceil(vectors.count() / block_rows), 1)
    bucketed_df = vectors.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    deduplicated = bucketed_df.repartition(num_blocks, "block").groupBy(
        "block", "vec_id"
    )
    deduplicated = deduplicated.agg(F.min("vector").alias("vector"))
    return (
        checkpoint_to_parquet(
            deduplicated.groupBy("block").applyInArrow(
                _build_cover_tree, "block long, tree binary"
            )
        ),
        num_blocks,
    )


def _build_cover_tree(block: pa.Table) -> pa.Table:
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(lengths), lengths.max()), np.int64)
    points[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    tree = CoverTree.build(points, block["vec_id"].to_numpy())
    return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})
