"""The block-split window path must equal the plain window, whatever the split."""

import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import history, sequence
from tests.conftest import rows

SCHEMA = "player_id string, season int, week int, stat_id long, ppr_points double, targets int"


def _panel(spark, seed):
    rng = random.Random(seed)
    data, sid = [], 0
    for p, n in (("HOT", 400), ("B", 7), ("C", 1), (None, 5), ("D", 30)):
        for _ in range(n):
            sid += 1
            pts = None if rng.random() < 0.1 else round(rng.uniform(-2, 30), 1)
            tg = None if rng.random() < 0.1 else rng.randint(0, 12)
            # Many lines share a week, as the unresolved-player id does.
            data.append((p, rng.choice([2022, 2023, 2024]), rng.randint(1, 4), sid, pts, tg))
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("blocks,hot_rows", [(3, 10), (7, 5), (16, 0)])
def test_split_history_matches_plain(spark, blocks, hot_rows):
    df = _panel(spark, blocks)
    plain = history.labelled_history(df, "player_id", min_games=3)
    keys = sequence.find_hot_keys(df, "player_id", hot_rows)
    split = history.labelled_history(df, "player_id", min_games=3, hot_keys=keys, blocks=blocks)
    assert rows(split) == rows(plain)


def test_split_labels_match_plain_for_two_column_entities(spark):
    df = _panel(spark, 1).withColumn("position", F.lit("WR"))
    spec = history.label_spec(("position", "player_id"), history.ORDER)
    keys = sequence.find_hot_keys(df, ("position", "player_id"), 20)
    plain = sequence.apply_plain(df, spec)
    split = sequence.sequence_columns(df, spec, keys, blocks=5)
    assert keys and rows(split) == rows(plain)


def test_repartitioning_changes_nothing(spark):
    df = _panel(spark, 9)
    a = history.labelled_history(df, "player_id", min_games=2)
    b = history.labelled_history(df.repartition(13), "player_id", min_games=2)
    assert rows(a) == rows(b)


def test_split_gate_matches_plain(spark):
    df = _panel(spark, 4)
    keys = sequence.find_hot_keys(df, "player_id", 6)
    plain = history.labelled_gated(df, "player_id", min_games=3)
    split = history.labelled_gated(df, "player_id", min_games=3, hot_keys=keys, blocks=4)
    assert keys and rows(split) == rows(plain)


def test_key_lists_with_null_split_by_join(spark):
    df = _panel(spark, 6)
    keys = sequence.find_hot_keys(df, "player_id", 0)
    cool, hot = sequence.split_by_keys(df, "player_id", keys)
    assert cool.count() == 0 and hot.count() == df.count()
    plain = history.labelled_history(df, "player_id", min_games=2)
    split = history.labelled_history(df, "player_id", min_games=2, hot_keys=keys, blocks=3)
    assert rows(split) == rows(plain)


@pytest.mark.parametrize("blocks", [4, 16])
@pytest.mark.parametrize("min_games", [None, 4])
def test_one_very_long_player_equals_the_plain_window(spark, blocks, min_games):
    """One player with 100,000 lines, more than a range partitioning looks at to place its borders."""
    lines = spark.range(101_000).selectExpr(
        "IF(id < 100000, 'long', concat('p', id % 50)) AS player_id", "CAST(2012 + id % 13 AS int) AS season",
        "CAST(1 + id % 17 AS int) AS week", "id AS stat_id",
        *(f"CAST(pmod(xxhash64(id, {i}), 40) AS {kind}) AS {name}" for i, (name, kind) in enumerate(
            (("ppr_points", "double"), ("receptions", "int"), ("targets", "int"), ("receiving_yards", "int")))))
    plain = history.labelled_history(lines, min_games=min_games)
    split = history.labelled_history(lines, min_games=min_games, hot_keys=[("long",)], blocks=blocks)
    digest = lambda df: df.selectExpr("count(*)", "bit_xor(xxhash64(*))", "sum(next_week_ppr_points)").first()
    assert digest(plain)[0] > 100_000 - 50
    assert digest(split.select(plain.columns)) == digest(plain)


def test_thousands_of_hot_pairs(spark):
    pairs = spark.range(6000).selectExpr("concat('pos', id % 3) AS position", "IF(id = 0, NULL, concat('p', id)) AS player_id")
    keys = [tuple(r) for r in pairs.limit(5000).collect()]
    cool, hot = sequence.split_by_keys(pairs, ("position", "player_id"), keys)
    assert (cool.count(), hot.count()) == (1000, 5000)


def test_split_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(x):
        computed.add(1)
        return x

    df = spark.range(40).select(F.udf(counted, "long")("id").alias("stat_id"), (F.col("id") % 2).alias("player_id"))
    cool, hot = sequence.split_by_keys(df, "player_id", [(1,)])
    assert (cool.count(), hot.count(), hot.agg(F.sum("stat_id")).first()[0]) == (20, 20, 400)
    assert computed.value == 40
