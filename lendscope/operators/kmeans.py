"""Deterministic k-means for sparse vectors over a bounded set of coordinates.

Spark ML initializes k-means by sampling partitions, so its clusters depend on the file layout. Here
initialization depends only on the data: vectors are grouped by their largest coordinate. Each
iteration is one aggregation that yields the centroids, with one entry per cluster and coordinate.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.storage.workspace import materialize

# Round centroids before assignment so that floating-point summation order cannot affect ties.
_CENTROID_DECIMALS = 8


def kmeans(vectors: DataFrame, n_clusters: int, tolerance: float = 1e-3) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its Euclidean ``distance`` to the centroid.

    ``vector`` must be a non-empty map from coordinate names to numbers. Iteration stops when the
    relative decrease in inertia (the sum of squared distances) is at most ``tolerance``.
    """
    vectors = materialize(vectors)
    coordinates = _coordinates_by_dominance(vectors)
    if not coordinates:
        return vectors.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    points = materialize(vectors.withColumn("point", _to_sparse_vector(coordinates)))
    cluster = F.least(F.array_max("point")["axis"], F.lit(n_clusters - 1))
    centroids, inertia = _compute_centroids_and_inertia(
        points, cluster, len(coordinates)
    )
    while True:
        cluster = _nearest_cluster(centroids)
        previous_inertia = inertia
        centroids, inertia = _compute_centroids_and_inertia(
            points, cluster, len(coordinates)
        )
        if previous_inertia - inertia <= tolerance * abs(previous_inertia):
            break
    assigned = points.withColumn("cluster", cluster)
    return assigned.withColumn("distance", _distance_to_centroid(centroids)).drop(
        "point"
    )


def _coordinates_by_dominance(vectors: DataFrame) -> list[str]:
    """Return all coordinates, sorted by how often each is a vector's largest, descending."""
    entries = vectors.select(
        F.explode("vector"), F.array_max(F.map_values("vector")).alias("top")
    )
    counts = entries.groupBy("key").agg(
        F.count_if(F.col("value") == F.col("top")).alias("led")
    )
    return [
        row.key for row in sorted(counts.collect(), key=lambda row: (-row.led, row.key))
    ]


def _to_sparse_vector(coordinates: list[str]) -> Column:
    """Encode ``vector`` as a sorted array of (value, axis), so equal vectors give equal arrays."""
    names = _nested_literal(coordinates, "array<string>")

    def encode_entry(entry: Column) -> Column:
        axis = (F.array_position(names, entry["key"]) - 1).cast("int")
        return F.struct(entry["value"].alias("value"), axis.alias("axis"))

    return F.sort_array(F.transform(F.map_entries("vector"), encode_entry))


def _compute_centroids_and_inertia(
    points: DataFrame, cluster: Column, n_dims: int
) -> tuple[dict[int, np.ndarray], float]:
    """Return the centroids of non-empty clusters and the sum of squared distances to them."""
    totals = (
        points.select(cluster.alias("cluster"), "point")
        .select("cluster", F.posexplode("point").alias("place", "entry"))
        .groupBy("cluster", "entry.axis")
        .agg(
            F.sum("entry.value").alias("total"),
            F.sum(F.col("entry.value") ** 2).alias("squares"),
            F.count_if(F.col("place") == 0).alias("members"),
        )
        .collect()
    )
    centroids = {}
    inertia = sum(row.squares for row in totals)
    for label in sorted({row.cluster for row in totals}):
        stats = [row for row in totals if row.cluster == label]
        cluster_size = sum(row.members for row in stats)
        centroids[label] = np.zeros(n_dims)
        centroids[label][[row.axis for row in stats]] = [
            row.total / cluster_size for row in stats
        ]
        inertia -= cluster_size * float(centroids[label] @ centroids[label])
    return centroids, inertia


def _nearest_cluster(centroids: dict[int, np.ndarray]) -> Column:
    """Return the cluster nearest to ``point``, omitting the point's norm as a constant term."""
    rounded = {
        label: centroid.round(_CENTROID_DECIMALS)
        for label, centroid in centroids.items()
    }
    centroid_structs = _nested_literal(
        [
            {
                "cluster": label,
                "mean": centroid.tolist(),
                "square": float(centroid @ centroid),
            }
            for label, centroid in rounded.items()
        ],
        "array<struct<cluster: int, mean: array<double>, square: double>>",
    )

    def score_centroid(centroid: Column) -> Column:
        score = F.aggregate(
            "point",
            centroid["square"],
            lambda acc, entry: acc
            - 2 * entry["value"] * centroid["mean"][entry["axis"]],
        )
        return F.struct(score.alias("score"), centroid["cluster"].alias("cluster"))

    return F.array_min(F.transform(centroid_structs, score_centroid))["cluster"]


def _distance_to_centroid(centroids: dict[int, np.ndarray]) -> Column:
    """Return the Euclidean distance from ``point`` to its centroid.

    Only the point's stored coordinates are visited. The others contribute the remainder of the
    centroid's squared norm.
    """
    cluster = F.col("cluster").cast("string")
    centroid_lists = {label: values.tolist() for label, values in centroids.items()}
    squared_norms = {
        label: float(values @ values) for label, values in centroids.items()
    }
    centroid = _nested_literal(centroid_lists, "map<string, array<double>>")[cluster]
    squared_norm = _nested_literal(squared_norms, "map<string, double>")[cluster]

    def sum_of_squares(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "point", F.lit(0.0), lambda acc, entry: acc + term(entry) ** 2
        )

    partial_sum = sum_of_squares(lambda entry: entry["value"] - centroid[entry["axis"]])
    remainder = squared_norm - sum_of_squares(lambda entry: centroid[entry["axis"]])
    # If the point has all of the centroid's coordinates, the remainder is only rounding error.
    return F.sqrt(
        partial_sum + F.when(remainder > squared_norm * 1e-14, remainder).otherwise(0.0)
    )


def _nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal from JSON.

    Spark constant-folds it once, which is much faster than building it element by element.
    """
    return F.from_json(F.lit(json.dumps(value)), schema)
