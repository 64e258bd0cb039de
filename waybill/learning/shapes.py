"""Cluster messages by their set of top-level keys (their shape).

Runs k-means on multi-hot key vectors, using the distinct shapes weighted by record count.
Centroids are stored in a table with one row per key, so there is no limit on the number of
shapes or keys.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from waybill.functions import json_text, outline
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

# Sentinel key added to every shape, so its count in a cluster equals the cluster size.
_ALL_RECORDS_KEY = ""


class Clustering(NamedTuple):
    """Per-record cluster assignments (``members``) and cluster sizes and key counts (``profiles``)."""

    members: DataFrame
    profiles: DataFrame


class _Centroids(NamedTuple):
    """Per-cluster key counts, sizes and sums of squared counts, plus the total k-means cost."""

    counts: Lookup
    sizes: dict[int, int]
    squares: dict[int, int]
    cost: float


def cluster_shapes(
    objects: DataFrame, n_clusters: int = 8, max_iter: int = 10, tol: float = 0.02
) -> Clustering:
    """Cluster parsed objects that have a ``record_id``.

    Initially the most frequent shapes each get their own cluster and the rest share the last one.
    The cost never increases, and iteration stops once the relative improvement is at most ``tol``.
    All aggregations use integers, so the result doesn't depend on row order.
    """
    shape = array_join(
        sort_array(array_append(outline.quoted_keys(), _ALL_RECORDS_KEY)), "\n"
    )
    records = stage(objects.select("record_id", shape.alias("shape")), "shapes")
    shape_counts = records.groupBy("shape").agg(
        F.min("record_id").alias("shape_id"), count("*").alias("records")
    )
    shapes = stage(shape_counts, "shapes")
    shape_keys = shapes.select(
        "shape_id", "records", explode(split("shape", "\n")).alias("key")
    )

    assignments = _initialize_clusters(shapes, n_clusters)
    centroids = _compute_centroids(assignments, n_clusters)
    for _ in range(max_iter if centroids.cost > 0 else 0):
        assignments = _assign_nearest_centroid(shape_keys, centroids)
        prev_centroids = centroids
        centroids = _compute_centroids(assignments, n_clusters)
        if centroids.cost >= prev_centroids.cost * (1 - tol):
            break

    shape_clusters = assignments.select(
        array_join(sort_array("keys"), "\n").alias("shape"),
        (F.size("keys") - 1).alias("key_count"),
        "cluster_no",
    )
    members = (
        Lookup(shape_clusters, "shape").attach(records, rereadable=True).drop("shape")
    )
    return Clustering(members, _profiles(centroids, n_clusters))


def _initialize_clusters(shapes: DataFrame, n_clusters: int) -> DataFrame:
    top_shapes = shapes.orderBy(col("records").desc(), "shape_id").take(n_clusters - 1)
    seed_cases = (
        when(col("shape_id") == row.shape_id, i) for i, row in enumerate(top_shapes)
    )
    cluster_no = coalesce(*seed_cases, lit(n_clusters - 1))
    return shapes.withColumns({"keys": split("shape", "\n"), "cluster_no": cluster_no})


def _compute_centroids(assignments: DataFrame, n_clusters: int) -> _Centroids:
    cluster_nos = range(n_clusters)
    weights = (
        when(col("cluster_no") == i, col("records")).otherwise(0) for i in cluster_nos
    )
    key_counts = (
        assignments.select("*", explode("keys").alias("key"))
        .groupBy("key")
        .agg(array(*map(F.sum, weights)).alias("counts"))
    )
    decimal_counts = [col("counts")[i].cast("decimal(18, 0)") for i in cluster_nos]
    totals = array(*(array(F.max(n), F.sum(n), F.sum(n * n)) for n in decimal_counts))
    counts = Lookup(key_counts, "key", totals=totals)

    nonempty_totals = {
        i: [*map(int, row)] for i, row in enumerate(counts.measured["totals"]) if row[0]
    }
    return _Centroids(
        counts,
        sizes={i: size for i, (size, _, _) in nonempty_totals.items()},
        squares={i: sum_sq for i, (_, _, sum_sq) in nonempty_totals.items()},
        cost=sum(
            total - sum_sq / size for size, total, sum_sq in nonempty_totals.values()
        ),
    )


def _assign_nearest_centroid(shape_keys: DataFrame, centroids: _Centroids) -> DataFrame:
    """Assign each shape to its nearest centroid.

    Distances omit the shape's squared norm, which is the same for every centroid.
    """

    def squared_distance(cluster_no: int, size: int) -> Column:
        squared = (
            centroids.squares[cluster_no] / size**2
            - 2 * F.sum(col("counts")[cluster_no]) / size
        )
        return struct(squared.alias("squared"), lit(cluster_no).alias("cluster_no"))

    distances = [
        squared_distance(cluster_no, size)
        for cluster_no, size in centroids.sizes.items()
    ]
    joined = centroids.counts.attach(shape_keys, "inner", rereadable=True)
    return joined.groupBy("shape_id", "records").agg(
        collect_list("key").alias("keys"),
        array_min(array(*distances))["cluster_no"].alias("cluster_no"),
    )


def _profiles(centroids: _Centroids, n_clusters: int) -> DataFrame:
    """Return each key's frequency per cluster. A null ``key_name`` marks the cluster total."""
    size = lit([centroids.sizes.get(i, 0) for i in range(n_clusters)])[
        col("cluster_no")
    ]
    exploded_counts = posexplode("counts").alias("cluster_no", "records")
    counts = centroids.counts.rows.select("key", exploded_counts)
    return counts.where(col("records") > 0).select(
        "cluster_no",
        size.cast("long").alias("cluster_records"),
        json_text.unquote(col("key")).alias("key_name"),
        "records",
        (col("records") / size).alias("frequency"),
    )
