"""Exact nearest neighbours among 64-bit codes by incremental multi-index hashing.

A code has four segments of 16 bits, each with an index of its own. A search looks up a query's
segments, then all values at one differing bit, at two, and so on. After step ``t`` every code at a
distance of ``t`` or less has been met, as a code that was not differs in more bits than that. The
search ends once that distance holds k codes.

Codes and queries are searched in blocks of bounded size. Equal codes are one code with its k
least ids, and equal queries are one search.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

SEGMENTS, BITS = 4, 16
# Codes are copied to every block of queries, so those are large too: a table of 100 million codes, a twentieth of
# them queries, copies each code 77 times.
CODE_BLOCK, QUERY_BLOCK = 1 << 17, 1 << 16


def sign_code(vector: Column) -> Column:
    """One bit for each of 64 values, set if it is above zero; null for other lengths."""
    bit = lambda code, value: F.shiftleft(code, 1).bitwiseOR(F.coalesce((value > 0).cast("long"), F.lit(0).cast("long")))
    return F.when(F.size(vector) == SEGMENTS * BITS, F.aggregate(vector, F.lit(0).cast("long"), bit))


class SegmentIndex:
    """The codes of one block by each of their segments; ``weights`` is how many ids a code has."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        self.codes, self.weights = codes, weights
        self.segments = codes.view(np.uint16).reshape(-1, SEGMENTS)
        self.order = [np.argsort(s, kind="stable") for s in self.segments.T]
        self.starts = [np.concatenate([[0], np.bincount(s, minlength=1 << BITS).cumsum()]) for s in self.segments.T]
        self.flips: list[np.ndarray] = []
        self.met = np.zeros(len(codes), bool)

    def at_radius(self, radius: int) -> np.ndarray:
        """All 16-bit values with ``radius`` bits set."""
        while len(self.flips) <= radius:
            chosen = combinations([1 << i for i in range(BITS)], len(self.flips))
            self.flips.append(np.array([sum(c) for c in chosen], np.int64))
        return self.flips[radius]

    def search(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes within the least distance that holds ``k`` ids."""
        parts = np.array([query]).view(np.uint16)
        places, distances = [], []
        within = np.zeros(SEGMENTS * BITS + 1)
        for step in range(SEGMENTS * BITS + 1):
            radius, segment = divmod(step, SEGMENTS)
            if radius <= BITS:
                values = self.at_radius(radius) ^ int(parts[segment])
                starts, ends = self.starts[segment][values], self.starts[segment][values + 1]
                sizes = ends - starts
                ranges = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
                found = self.order[segment][ranges]
                found = found[~self.met[found]]
                self.met[found] = True
                away = np.bitwise_count(self.codes[found] ^ query)
                places.append(found)
                distances.append(away)
                within += np.bincount(away, self.weights[found], len(within))
            if within[:step + 1].sum() >= k:
                break
        places, distances = np.concatenate(places), np.concatenate(distances)
        self.met[places] = False
        near = distances <= step
        return places[near], distances[near]


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10, code_block: int = CODE_BLOCK) -> DataFrame:
    """``(query_id, rank, id, distance)``: the ``k`` nearest of ``codes(id, code)`` to each of ``queries(id, code)``.

    Equal distances rank by id. A query that is among the codes finds itself. Rows without id or
    code are passed over; with fewer than ``k`` codes a query gets them all. An id that repeats
    with one code counts once.
    """
    least = Window.partitionBy("code").orderBy("id")
    known = (codes.select("id", "code").dropna().distinct().withColumn("n", F.row_number().over(least)).where(F.col("n") <= k)
             .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    known, asked = stored(known), stored(queries.select("code").dropna().distinct())
    code_blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((known, code_block), (asked, QUERY_BLOCK)))
    block = lambda blocks: F.pmod(F.xxhash64("code"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    known = known.select("code", "ids", block(code_blocks).alias("code_block"), every(query_blocks).alias("query_block"))
    asked = asked.select("code", every(code_blocks).alias("code_block"), block(query_blocks).alias("query_block"))

    def search(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(known):
            ids = known["ids"].tolist()
            index = SegmentIndex(known["code"].to_numpy(np.int64).view(np.uint64), np.array([len(i) for i in ids]))
            for query in asked["code"].to_numpy(np.int64):
                found = zip(*index.search(query.view(np.uint64), k))
                near = sorted((int(away), i) for place, away in found for i in ids[place])[:k]
                rows += [(query, i, away) for away, i in near]
        return pd.DataFrame(rows, columns=["code", "id", "distance"])

    blocks = ["code_block", "query_block"]
    id_type = codes.schema["id"].dataType.simpleString()
    found = known.groupBy(blocks).cogroup(asked.groupBy(blocks)).applyInPandas(search, f"code long, id {id_type}, distance int")
    best = Window.partitionBy("code").orderBy("distance", "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (queries.select(F.col("id").alias("query_id"), "code").dropna().distinct().join(found, "code")
            .select("query_id", "rank", "id", "distance"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors nearest by sign code to every twentieth vector, among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest(codes, codes.where("id % 20 = 0"))
