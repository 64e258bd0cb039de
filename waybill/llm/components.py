"""Compute connected components of arbitrarily large graphs using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage_with_metrics


def connected_components(edge_list: DataFrame) -> Lookup:
    """Return a lookup from ``doc_id`` to ``root``, the smallest id in its component.

    ``edge_list`` must be a materialized table with two id columns. Roots have no row in the result.

    In each iteration, every vertex takes its smallest neighbour as its parent and shortcuts to its
    grandparent, and the other edges are rewired to their endpoints' parents (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Paths shrink
    geometrically and the edge count never grows. A high-degree vertex's neighbours are only
    combined by a minimum, which is partially aggregated before the shuffle.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("lower")
    )
    edges = edges.where(col("doc_id") != col("lower"))
    while True:
        parents = Lookup(
            edges.groupBy("doc_id").agg(F.min("lower").alias("root")), "doc_id"
        )
        edges_by_lower = parents.attach(edges, rereadable=True).toDF(
            "upper", "doc_id", "upper_parent"
        )
        is_parent = col("doc_id") == col("upper_parent")
        src = when(is_parent, col("upper")).otherwise(col("upper_parent"))
        dst = coalesce("root", "doc_id")
        next_edges = (
            parents.attach(edges_by_lower)
            .where(src != dst)
            .select(
                greatest(src, dst).alias("doc_id"),
                least(src, dst).alias("lower"),
                (is_parent & col("root").isNull()).alias("settled"),
            )
        )
        next_edges, metrics = stage_with_metrics(
            next_edges, "edges", unsettled=count_if(~col("settled"))
        )
        if not metrics["unsettled"]:
            return parents
        edges = next_edges.drop("settled")
