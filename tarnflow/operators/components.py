"""Connected components by iterative graph contraction, based on Borůvka's algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tarnflow.storage import materialize


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Label each node with its connected `component` in the two-column edge list `edges`.

    Each iteration merges every node towards a random neighbour, shrinking the graph by a constant
    factor. The iteration count is therefore logarithmic in the size of the largest component,
    regardless of its diameter. Adjacency lists are never collected, and every iteration is
    materialized, so losing an executor costs at most the current one.
    """
    remaining_edges = materialize(_normalize_edges(edges.toDF("a", "b")), "edges")
    mappings = []
    while not remaining_edges.isEmpty():
        mapping = _merge_step(remaining_edges, seed=len(mappings))
        contracted = _relabel(_relabel(remaining_edges, "a", mapping), "b", mapping)
        remaining_edges = materialize(_normalize_edges(contracted), "edges")
        mappings.append(mapping)

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    labels = None
    for mapping in reversed([nodes.withColumn("component", col(node_col)), *mappings]):
        labels = mapping if labels is None else _relabel(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    no_loops = edges.filter(col("a") != col("b"))
    return no_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_step(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its parent (the neighbour with the lowest hash), or to its grandparent if
    that hashes lower. A star collapses in one step, and mutual parents get the same label.
    """
    arcs = array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    ranked = struct(xxhash64("b", lit(seed)).alias("rank"), col("b").alias("node"))
    parents = edges.select(inline(arcs)).groupBy("a").agg(F.min(ranked).alias("pick"))
    parents = materialize(parents, "picks")
    return parents.join(
        parents.toDF("via", "onward"), col("pick.node") == col("via")
    ).select(col("a").alias("node"), least("pick", "onward")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` from `node` to `component` using `labels`, keeping unmatched values."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return relabelled.select(*df.columns)
