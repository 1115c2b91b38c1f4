import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import clustering


def plain_clusters(vectors, starts, rounds=10):
    """Every vector against every centroid, in Python's own integers."""
    centroids = [list(map(int, c)) for c in starts]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (away(v, centroids[i]), i))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in vectors:
            groups[nearest(v)].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [(nearest(v), away(v, centroids[nearest(v)])) for v in vectors], centroids


def test_the_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        keys = clustering.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clusters_equal_a_plain_search(spark):
    random = np.random.default_rng(2)
    centres = random.integers(-2000, 2000, (5, 10))
    x = (centres[random.integers(0, 5, 900)] + random.integers(-150, 150, (900, 10))).tolist() + [[7] * 10] * 300 + [[-3, 4] * 5] * 2
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(x)], "id long, vector array<long>, distance string")
    found, centroids = clustering.clustered(rows.repartition(5), F.hash("id"), k=6)
    order = [r.id for r in rows.orderBy(F.hash("id"), "vector").limit(6).collect()]
    wanted, plain = plain_clusters(x, [x[i] for i in order])
    assert centroids.tolist() == plain
    assert sorted((r.id, r.cluster, r.distance) for r in found.collect()) == [(i, *w) for i, w in enumerate(wanted)]


def test_boxes_rule_out_far_centroids_and_keep_ties():
    centroids = np.array([[0, 0], [100, 0], [0, 10], [0, -10]])
    assert clustering.candidates(np.array([-2, 5]), np.array([2, 5]), centroids).tolist() == [0, 2]
    assert clustering.candidates(np.array([90, -1]), np.array([99, 1]), centroids).tolist() == [1]


def test_embeddings_with_odd_rows(spark, scratch):
    random = np.random.default_rng(4)
    good = [(i, random.normal(0, 0.2, 64).tolist()) for i in range(40)] + [(5, [0.5] * 64)] * 3 + [(None, [-0.001] * 64)]
    odd = [(90, None), (91, []), (92, [0.1] * 63), (93, [0.1] * 63 + [None]), (94, [0.1] * 63 + [math.nan]), (95, [math.inf] + [0.1] * 63)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(*r, 1) for r in good + odd], schema).write.parquet(f"{scratch}/embeddings.parquet")
    found = clustering.embedding_clusters(spark, scratch)
    assert dict(found.dtypes) == {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint",
                                  "inertia": "bigint", "centroid_sha256": "string"}
    vectors = [[math.floor(float(np.float32(x)) * 1024) for x in v] for _, v in good]
    name = lambda i: hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()
    starts = sorted(range(len(good)), key=lambda i: (name(good[i][0]), vectors[i]))[:8]
    wanted, centroids = plain_clusters(vectors, [vectors[i] for i in starts])
    total = sum(d for _, d in wanted)
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted((
        (i, c, d, sum(e for b, e in wanted if b == c), total, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for (i, _), (c, d) in zip(good, wanted)), key=key)


@pytest.mark.parametrize("rows", [[], [(1, [10 ** 15, -3]), (2, [4, 4])]])
def test_few_rows_and_huge_values(spark, rows):
    found, centroids = clustering.clustered(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id"))
    assert found.count() == len(centroids) == len(rows)
    assert not rows or centroids[0, 0] == clustering.LARGEST
