import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm import mixing
from tests.llm.odd_documents import documents


def plain_targets(sizes, share=1.5, most=2.0):
    weights = dict(zip(sizes, [3, 1, 2] * len(sizes)))
    targets, left, free = {}, share * sum(sizes.values()), dict(weights)
    while free:
        level = left / sum(free.values())
        full = [s for s in free if level * free[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * w for s, w in free.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    random.seed(seed)
    sizes = {f"s{i:02}": random.choice([0, 5, 100, 4000]) + 1 for i in range(9)} | {None: 70}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_on_schedule(spark):
    random.seed(1)
    rows = [(i, random.choice("aaaaabcdef"), random.randint(0, 50)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mixed(docs).collect()
    assert sorted((r.doc_id, r.source, r.size) for r in mix) == rows
    taken, early = defaultdict(int), defaultdict(int)
    for r in mix:
        assert len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.size * len(r.positions)
        early[r.source] += r.size * sum(p < 0.5 for p in r.positions)
    targets = {r.source: r.target for r in mix}
    assert all(abs(taken[s] - t) <= 25 for s, t in targets.items())
    for source, (first, last) in zip("abc", mixing.SCHEDULES):
        asked = (first + (last - first) / 4) / (first + last)
        assert early[source] / taken[source] == pytest.approx(asked, abs=0.03)
    assert sorted(mix) == sorted(mixing.mixed(docs.repartition(7)).collect())


def test_repeated_rows_count_once_each(spark):
    rows = [(1, "a", 7)] * 3 + [(2, "b", 20), (3, "b", 20), (None, "a", 3), (None, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mixed(docs).collect()
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.source, r["size"])) for r in mix)
    for source, target in {(r.source, r.target) for r in mix}:
        assert abs(sum(r["size"] * len(r.positions) for r in mix if r.source == source) - target) <= 10


def test_odd_documents(spark):
    docs = documents(spark).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), "hash")
    mix = mixing.mixed(docs).collect()
    assert len(mix) == docs.count()
    assert all(r["size"] > 0 or not r.positions for r in mix)
    assert mixing.mixed(docs.limit(0)).count() == 0
