"""Centroid clustering (k-means) in exact integers, with zone maps over blocks of near vectors.

Vectors are sorted along a Hilbert curve through their widest components and packed into blocks. A
block's zone map is the box of its least and greatest components. Over a box, the difference between the
squared distances to two centroids is bounded; a centroid that is farther than another for all of the box
cannot be the nearest of any vector in it. Only the centroids left are compared with the vectors.

Each round is one pass over the blocks, which returns one sum for each centroid and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

BLOCK = 512
# The curve runs through this many components, each cut into 256 steps.
CURVE_COMPONENTS, CURVE_BITS = 8, 8
# Larger values are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 24


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``cells``, whole numbers below ``2 ** bits``.

    By Skilling's method ("Programming the Hilbert curve", 2004): undo the turns of the curve in each
    halving of the cube, then read the Gray code. Rows may have at most 64 bits in all.
    """
    x = [c.astype(np.uint64) for c in cells.T]
    one = np.uint64(1)
    halvings = [one << np.uint64(b) for b in range(bits - 1, 0, -1)]
    for half in halvings:
        low = half - one
        for i in range(len(x)):
            upper = (x[i] & half) != 0
            exchanged = np.where(upper, 0, (x[0] ^ x[i]) & low).astype(np.uint64)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ exchanged)
            x[i] = x[i] ^ exchanged
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turned = np.zeros(len(cells), np.uint64)
    for half in halvings:
        turned ^= np.where((x[-1] & half) != 0, half - one, 0).astype(np.uint64)
    keys = np.zeros(len(cells), np.uint64)
    for b in range(bits - 1, -1, -1):
        for column in x:
            keys = keys << one | ((column ^ turned) >> np.uint64(b)) & one
    return keys


def blocks(vectors: DataFrame, size: int = BLOCK) -> DataFrame:
    """``(ids, vectors, low, high)``: the rows of ``vectors(id, vector)`` in blocks along the curve.

    ``vectors``, ``low`` and ``high`` are packed 32-bit integers.
    """
    width = vectors.select(F.size("vector")).first()[0]
    spread = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("spread"))
    widest = spread.orderBy(F.desc("spread"), "i").limit(CURVE_COMPONENTS).collect()
    chosen = [r.i for r in widest]
    low, high = (np.array([r[c] for r in widest], np.int64) for c in ("low", "high"))

    @F.pandas_udf("long")
    def along_curve(rows: pd.Series) -> pd.Series:
        x = np.stack(rows.to_list())[:, chosen].astype(np.int64)
        keys = hilbert_keys((x - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1))
        return pd.Series((keys ^ np.uint64(1 << 63)).view(np.int64))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = np.stack(rows["vector"].to_list()).astype("<i4") if len(rows) else np.zeros((0, width), "<i4")
            ids = rows["id"].to_numpy(object)
            cuts = range(0, len(rows), size)
            yield pd.DataFrame({"ids": [ids[i:i + size] for i in cuts], "vectors": [x[i:i + size].tobytes() for i in cuts],
                                "low": [x[i:i + size].min(axis=0).tobytes() for i in cuts],
                                "high": [x[i:i + size].max(axis=0).tobytes() for i in cuts]})

    # The id is part of the order, so that many equal vectors spread over many tasks.
    order = ["place", F.xxhash64("id")]
    placed = stored(vectors.withColumn("place", along_curve("vector")))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = vectors.schema["id"].dataType.simpleString()
    return stored(placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .mapInPandas(pack, f"ids array<{id_type}>, vectors binary, low binary, high binary"))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest, or tie for it, somewhere in the box.

    |v - a|^2 - |v - b|^2 is linear in v, so its greatest value over a box stands at a corner. Where that
    is below zero, a is nearer than b everywhere.
    """
    between = centroids[None] - centroids[:, None]
    squares = (centroids ** 2).sum(axis=1)
    most = 2 * np.maximum(low * between, high * between).sum(axis=2) + squares[:, None] - squares[None]
    return np.flatnonzero(~(most < 0).any(axis=0))


def nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one on a tie, and its squared distance."""
    left = candidates(low, high, centroids)
    away = np.stack([((x - centroids[i]) ** 2).sum(axis=1) for i in left])
    best = away.argmin(axis=0)
    return left[best], away[best, np.arange(len(x))]


def unpacked(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed, "<i4").reshape(-1, width).astype(np.int64)


def compared(rows: pd.DataFrame, centroids: np.ndarray) -> Iterator[tuple]:
    """For each block: its ids, vectors, and what ``nearest`` finds."""
    for ids, *packed in rows[["ids", "vectors", "low", "high"]].itertuples(index=False, name=None):
        x, low, high = (unpacked(p, centroids.shape[1]) for p in packed)
        yield ids, x, *nearest(x, low[0], high[0], centroids)


def moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, or as it was without any."""
    k, width = centroids.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k, width + 1), np.int64)
        for rows in batches:
            for _, x, cluster, _ in compared(rows, centroids):
                for i in np.unique(cluster):
                    own = x[cluster == i]
                    sums[i] += np.append(own.sum(axis=0), len(own))
        yield pd.DataFrame({"cluster": range(k), "sums": list(sums)})

    found = packed.mapInPandas(run, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("i", "x"))
    after, sums = centroids.copy(), np.zeros((k, width + 1), np.int64)
    for r in found.groupBy("cluster", "i").agg(F.sum("x").alias("x")).collect():
        sums[r.cluster, r.i] = r.x
    full = sums[:, -1] > 0
    after[full] = sums[full, :-1] // sums[full, -1:]
    return after


def clustered(vectors: DataFrame, starts: Column, k: int = 8, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` for each row of ``vectors(id, vector)``, and the centroids.

    ``vector`` is an array of equally many whole numbers, none of them null; those beyond
    ``LARGEST`` are cut to it. The ``k`` rows least by ``starts`` are the first centroids; fewer rows give
    fewer centroids. Repeated rows stay repeated, other columns are ignored, and a table without rows gives none.
    """
    spark = vectors.sparkSession
    cut = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.select("id", cut.alias("vector"))
    first = [r.vector for r in rows.orderBy(starts, "vector").limit(k).collect()]
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], schema), np.zeros((0, 0), np.int64)
    centroids, packed = np.array(first, np.int64), blocks(rows)
    for _ in range(rounds):
        centroids = moved(packed, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, _, cluster, distance in compared(batch, centroids):
                yield pd.DataFrame({"id": ids, "cluster": cluster, "distance": distance})

    return stored(packed.mapInPandas(assign, schema)), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector with 64 finite components, in steps of 1/1024, and how tight the clusters are."""
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(1e12)), F.lit(-1e12)) * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (spark.read.parquet(f"{sf_dir}/embeddings.parquet").where((F.size("embedding") == 64) & finite)
               .select(F.col("vec_id").alias("id"), whole.alias("vector")))
    found, centroids = clustered(vectors, F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256))
    named = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(named, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    # One row for each centroid.
    summary = F.broadcast(inertia.join(names, "cluster").crossJoin(total))
    return found.join(summary, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
