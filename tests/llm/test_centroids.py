"""Clusters against a plain loop over the same vectors."""

import hashlib
import math
import random

from ratebook.llm.centroids import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def by_hand(vectors, dimensions, clusters, rounds):
    """Every row's (id, cluster, distance), and the centroids, in plain Python."""
    kept = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in vectors
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in kept if i is not None)
    centroids = [p for _, p in by_hash[:clusters]]

    def place(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, p in kept:
            members.setdefault(place(p)[1], []).append(p)
        for k, ps in members.items():
            centroids[k] = tuple(sum(column) // len(ps) for column in zip(*ps, strict=True))
    return [(i, place(p)[1], place(p)[0]) for i, p in kept], centroids


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def check(spark, vectors, clusters):
    df = spark.createDataFrame([(i, v, 0, "other") for i, v in vectors], SCHEMA).repartition(3)
    found = centroid_clusters(df, dimensions=4, clusters=clusters).collect()
    placed, centroids = by_hand(vectors, 4, clusters, 3)
    assert order((r.vec_id, r.cluster, r.distance) for r in found) == order(placed)
    for r in found:
        assert r.cluster_inertia == sum(d for _, k, d in placed if k == r.cluster)
        assert r.inertia == sum(d for _, _, d in placed)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    return found


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.randint(-40, 40) / 32 for _ in range(4)]) for i in range(200)]
    vectors += [(300 + i, vectors[0][1]) for i in range(100)]  # a large group of copies
    vectors += [(400, None), (401, []), (402, [0.5] * 3), (403, [0.5, None, 0.5, 0.5]), (404, [0.5, math.nan, 0.0, 0.0]),
                (405, [math.inf, 0.0, 0.0, 0.0]), (None, [0.25] * 4), (7, vectors[7][1]), (7, [1.0] * 4)]
    assert len({r.cluster for r in check(spark, vectors, 5)}) == 5


def test_fewer_vectors_than_clusters(spark):
    assert len(check(spark, [(1, [0.0] * 4), (2, [1.0] * 4), (3, [1.0] * 4)], 16)) == 3


def test_no_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
