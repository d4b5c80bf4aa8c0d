"""Lloyd's k-means for sparse vectors. Centroids are stored in a DataFrame to support any number of dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devtide.operators.skew_join import skew_join
from devtide.sources.scratch import Scratch, materialize

_POINT_COLUMNS = ("point", "weight", "cluster")
# Only reassign a point if another centroid is closer by this margin, so rounding errors cannot cause oscillation.
_DISTANCE_TOLERANCE = 1e-12


def k_means(coordinates: DataFrame, k: int, tolerance: float = 0.001) -> DataFrame:
    """Return each `point` with its `cluster` (0 to `k - 1`) and Euclidean `distance` to that cluster's centroid.

    `coordinates` has one row (`point`, `weight`, `dimension`, `value`) per non-zero value. Clusters are initialised
    from the most common dominant dimensions. Iterates until the fraction of total weight that would be reassigned to
    a closer centroid is at most `tolerance`.
    """
    with Scratch(coordinates.sparkSession, "k-means") as scratch:
        coordinates = scratch.save(coordinates)
        assignments = _init_clusters(coordinates, k)
        while True:
            scored = scratch.save(
                _find_nearest_clusters(
                    coordinates.join(assignments, "point"), k, scratch
                )
            )
            weight_if_reassigned = F.when(
                F.col("nearest") != F.col("cluster"), F.col("weight")
            )
            reassigned_weight, total_weight = scored.agg(
                F.sum(weight_if_reassigned), F.sum("weight")
            ).first()
            if not reassigned_weight or reassigned_weight <= tolerance * total_weight:
                return materialize(
                    scored.select("point", "cluster", "distance"), "clusters"
                )
            assignments = scored.select("point", F.col("nearest").alias("cluster"))


def _init_clusters(coordinates: DataFrame, k: int) -> DataFrame:
    dominant_dims = coordinates.groupBy("point", "weight").agg(
        F.max(F.struct("value", "dimension")).alias("top")
    )
    dim_weights = dominant_dims.groupBy("top.dimension").agg(
        F.sum("weight").alias("weight")
    )
    top_dims = dim_weights.orderBy(F.desc("weight"), "dimension").take(k - 1)
    cluster_cases = (
        F.when(F.col("top.dimension") == row.dimension, cluster)
        for cluster, row in enumerate(top_dims)
    )
    return dominant_dims.select(
        "point", F.coalesce(*cluster_cases, F.lit(len(top_dims))).alias("cluster")
    )


def _find_nearest_clusters(members: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Return each point with the `distance` to its current centroid and its `nearest` cluster."""
    sizes = (
        members.select(*_POINT_COLUMNS)
        .distinct()
        .groupBy("cluster")
        .agg(F.sum("weight").alias("size"))
    )
    sums = members.groupBy("cluster", "dimension").agg(
        F.sum(F.col("weight") * F.col("value")).alias("sum")
    )
    centroids = scratch.save(
        skew_join(sums, sizes, "cluster").withColumn(
            "mean", F.col("sum") / F.col("size")
        )
    )
    centroid_stats = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2), F.count("*")
    ).take(k) or [(0, 0.0, 0)]
    means_by_dim = centroids.groupBy("dimension").agg(
        F.array(
            *(
                F.sum(F.when(F.col("cluster") == c, F.col("mean")).otherwise(0.0))
                for c in range(k)
            )
        ).alias("means")
    )

    # Squared distance is the sum over the point's non-zero dimensions plus the centroid's squared norm over the rest.
    sq_distances = []
    for cluster, sq_norm, nnz in centroid_stats:
        mean = F.col("means")[cluster]
        residual = F.when(
            F.count_if(mean != 0) < nnz,
            F.greatest(sq_norm - F.sum(mean**2), F.lit(0.0)),
        ).otherwise(0.0)
        sq_distance = F.sum((F.col("value") - mean) ** 2) + residual
        sq_distances.append(
            F.struct(sq_distance.alias("square"), F.lit(cluster).alias("cluster"))
        )

    current_sq = F.filter(
        "squares", lambda entry: entry["cluster"] == F.col("cluster")
    )[0]["square"]
    best = F.array_min("squares")
    nearest = F.when(
        best["square"] < current_sq - _DISTANCE_TOLERANCE, best["cluster"]
    ).otherwise(F.col("cluster"))
    return (
        skew_join(members, means_by_dim, "dimension")
        .groupBy(*_POINT_COLUMNS)
        .agg(F.array(*sq_distances).alias("squares"))
        .select(
            *_POINT_COLUMNS,
            F.sqrt(current_sq).alias("distance"),
            nearest.alias("nearest")
        )
    )
