"""Clustering vectors around centroids in whole numbers.

Every component becomes an integer, so distances, sums and centroids are exact
and a rerun gives the same clusters on any number of machines. The centroids
stand in the query as literal arrays: each vector finds its own without a join
or a shuffle, and only the sums of a cluster's components leave a task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.session import materialize

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
#: Components from here on would take squared distances beyond 64 bits.
LARGEST = float(1 << 20)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all its components, and each is a finite number."""
    return F.coalesce(
        (F.size(vector) == dimensions)
        & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))),
        F.lit(False),
    )


def distance(vector: Column, centroid: list[int]) -> Column:
    """Squared Euclidean distance to one centroid."""
    there = F.lit(centroid).cast("array<bigint>")
    squares = F.zip_with(vector, there, lambda x, c: (x - c) * (x - c))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``distance`` and ``cluster`` of the nearest centroid; the first of equals."""
    return F.array_min(F.array(*[
        F.struct(distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)
    ]))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The points whose seeded id has the smallest SHA-256, in that order."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = points.where(F.col("vec_id").isNotNull()).orderBy(drawn, "point").limit(clusters)
    return [list(r.point) for r in first.select("point").collect()]


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's mean, rounded down; one without vectors stays."""
    dimensions = len(centroids[0])
    sums = (
        points.select("point", nearest(F.col("point"), centroids)["cluster"].alias("cluster"))
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(dimensions)])
    )
    moved = list(centroids)
    for r in sums.collect():  # one row per cluster
        moved[r.cluster] = [r[f"s{i}"] // r.n for i in range(dimensions)]
    return moved


def centroid_clusters(
    vectors: DataFrame,
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 1,
) -> DataFrame:
    """One row per usable vector of ``vectors`` (``vec_id``, ``embedding``):
    ``vec_id``, its ``cluster`` and squared ``distance`` in units of
    ``1 / scale``, the distance summed over the cluster (``cluster_inertia``)
    and over all (``inertia``), and the SHA-256 of the cluster's centroid.

    Vectors with another number of components, or with one that is NULL, not
    finite or 2**20 and more in size, are left out. Equal rows each count. With
    fewer vectors than ``clusters`` every vector starts one. Vectors without an
    id join a cluster but start none. An empty table gives no rows; other
    columns are ignored.
    """
    points = vectors.where(usable(F.col("embedding"), dimensions)).select(
        "vec_id", whole_numbers(F.col("embedding"), scale).alias("point")
    )
    centroids = first_centroids(points, clusters, seed) or [[0] * dimensions]
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)
    placed = materialize(
        points.select("vec_id", nearest(F.col("point"), centroids).alias("near")).select("vec_id", "near.cluster", "near.distance")
    )
    spread = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return placed.select(
        "vec_id", "cluster", "distance",
        F.lit([spread.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.lit(digests)[F.col("cluster")].alias("centroid_sha256"),
    )
