import hashlib
import math
import random

import numpy as np

from hirelens.llm import zone_clusters as Z

VECTORS = "vec_id long, embedding array<float>, label int, v int, place string"


def plain_clusters(vectors, k, rounds, scale=1024):
    """Exact k-means in plain whole numbers."""
    points = {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))
                for i, p in points.items()}

    for _ in range(rounds):
        owner = assign()
        for j in range(len(centroids)):
            if mine := [points[i] for i, (_, c) in owner.items() if c == j]:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (c, d, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for i, (d, c) in assign().items()}


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(8)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    vectors = {i: [x + rng.gauss(0, 0.05 + 0.3 * (i % 2)) for x in centres[i % 5]] for i in range(900)}
    vectors |= {i: [0.25] * 6 for i in range(900, 1300)}   # one very common vector
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] * 6]
    rows = [(i, v, None, 1, "x") for i, v in [*vectors.items(), *zip(range(5000, 5006), odd)]]
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    got = Z.cluster(table, k=4, rounds=5, dims=6).collect()
    want = plain_clusters(vectors, 4, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == want
    assert {r["inertia"] for r in got} == {sum(d for _, d, _ in want.values())}
    for c in range(4):
        assert {r["cluster_inertia"] for r in got if r["cluster"] == c} <= {
            sum(d for j, d, _ in want.values() if j == c)}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1e30], 0, 0, ""), (None, [0.0, 0.0], 0, 0, "")], VECTORS)
    got = Z.cluster(table, dims=2).collect()
    assert sorted(r["cluster"] for r in got) == [0, 1] and {r["distance"] for r in got} == {0}
    assert Z.cluster(table.limit(0), dims=2).collect() == []


def test_boxes_never_rule_out_the_nearest_centroid():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-50, 50, (9, 4))
    for _ in range(200):
        points = rng.integers(-50, 50, 4) + rng.integers(-9, 9, (30, 4))
        among = Z.candidates(points.min(0), points.max(0), centroids)
        number, _ = Z.nearest(points, centroids, among)
        assert (number == Z.nearest(points, centroids, np.arange(9))[0]).all()


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    cells = np.array(np.meshgrid(*[range(4)] * 3)).reshape(3, -1).T
    order = np.argsort([k.tobytes() for k in Z.hilbert_keys(cells, 2)])
    assert (np.abs(np.diff(cells[order].astype(int), axis=0)).sum(1) == 1).all()
