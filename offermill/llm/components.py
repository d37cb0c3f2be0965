"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only a node's minimum neighbour, which is pre-aggregated, so the edges of a
high-degree node never land in a single task. Every step is checkpointed to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.operators.joins import salted_join
from offermill.sources.workspace import checkpoint_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    The input has columns ``left`` and ``right``. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. Roots get no row of their own.
    """
    edges = checkpoint_to_parquet(_canonicalize_edges(input_edges, "left", "right"))
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(checkpoint_to_parquet(_large_star(edges)))
        )
    return edges


def replace_with_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the root of its component."""
    joined = df.join(components.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = salted_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_neighbours, ["node"])
    return _canonicalize_edges(joined.withColumn("node", new_node), "node", "smallest")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    valid_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return valid_edges.select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).count() == 0
