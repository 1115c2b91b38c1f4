"""Forecast studies: replayed projections, interval percentiles, saved networks and boosted trees."""

import math
import random

import numpy as np
import pyspark.sql.functions as F
import pytest

from panelcast.models import mlp, projection, studies
from panelcast.models.frame import Standardizer
from panelcast.plans import dataset, jobs
from panelcast.sources import tables
from tests.conftest import rows

LABEL = "next_week_ppr_points"


def test_replay_equals_a_projection_for_each_week(spark, data_root):
    """One pass gives what projecting each week by itself gives."""
    folder = f"{data_root}/sf0.01"
    stats = tables.in_seasons(tables.read_table(spark, folder, tables.PLAYER_STATS), [2022, 2023, 2024])
    sources = dataset.Sources(stats)
    data = dataset.build_dataset(sources, min_games=None)[0].checkpoint()
    lines = dataset.prepare_lines(sources)
    got = studies.replayed_projections(data, studies.next_games(lines), F.col("ppr_points_rolling_5"), 2024)
    following = {}
    games = sorted(rows(lines, "player_id", "season", "week", "stat_id"))
    for one, after in zip(games, games[1:]):
        if one[0] == after[0]:
            following[one[3]] = after[1:3]
    want = []
    for week in range(1, 23):
        for r in projection.projection_candidates(data, 2024, week).collect():
            if following[r["stat_id"]] == (2024, week):
                want.append((2024, week, r["player_id"], r["stat_id"], r["ppr_points_rolling_5"], r[LABEL]))
    assert len(want) > 50 and rows(got) == sorted(want)


@pytest.mark.parametrize("n", [1, 7, 40])
def test_offsets_are_the_least_residuals_that_cover(spark, n):
    rng = random.Random(n)
    residuals = [rng.choice([-3.0, -1.0, 0.5, 2.0, rng.random()]) for _ in range(n)]
    df = spark.createDataFrame([(r, 0.0) for r in residuals], f"{LABEL} double, prediction double")
    least = lambda percent: min(r for r in residuals if 100 * sum(x <= r for x in residuals) >= percent * n)
    offsets = studies.residual_offsets(df)
    assert offsets == [(level, least(low), least(high)) for level, low, high in studies.LEVELS]
    covered = [r["coverage"] for r in studies.coverage(studies.intervals(df, offsets)).orderBy("level").collect()]
    assert covered == sorted(covered) and all(c >= level - 0.1 for c, (level, *_) in zip(covered, studies.LEVELS))


def test_saved_network_scores_as_before(spark, scratch):
    scaler = Standardizer(("a", "b"), (1.0, 2.0), (0.5, 1.0), (0.5, 0.0))
    model = mlp.MLPModel(scaler, mlp.init_params([2, 3, 2, 1], seed=4), mlp.MLPConfig(hidden=(3, 2)))
    mlp.save_network(model, spark, f"{scratch}/network")
    loaded = mlp.load_network(spark, f"{scratch}/network")
    assert loaded.scaler == scaler and all(np.array_equal(a, b) for a, b in zip(loaded.params, model.params))
    df = spark.createDataFrame([(float(i), math.sin(i)) for i in range(20)], "a double, b double")
    assert rows(df.select(model.prediction())) == rows(df.select(loaded.prediction()))


def test_context_and_trees_learn_what_decides_the_label(spark):
    """The label of these made-up rows follows a team feature and a status, not the base feature."""
    rng = random.Random(1)
    data = []
    for i in range(900):
        form, status = rng.random(), rng.choice([None, "Out", "Full"])
        data.append((("train", "validation", "test")[i % 3], rng.random(), rng.random(), form, status,
                     10 * form + 5 * (status == "Out") + rng.gauss(0, 0.1)))
    df = spark.createDataFrame(data, f"split string, base double, rival double, form double, status string, {LABEL} double").checkpoint()
    found = {r["feature_set"]: r for r in studies.context_study(spark, df, ["base"], ["rival"], ["form"], ["status"]).collect()}
    assert {k: r["features"] for k, r in found.items()} == {"base": 1, "opponent": 2, "team": 2, "injury": 3, "all": 5}
    assert found["all"]["test_rmse"] < 0.2 < found["team"]["test_rmse"] < found["base"]["test_rmse"]
    vectors = studies.feature_vectors(df, ["base", "rival", "form"])
    model = studies.fit_boosted_trees(vectors.where("split = 'train'"), vectors.where("split = 'validation'"), most_trees=6)
    errors = model.evaluateEachIteration(vectors.where("split = 'validation'"), "squared")
    assert errors[-1] == min(errors) and errors[-1] < 9


def test_a_schedule_in_several_files_keeps_its_first_row(spark, scratch):
    """The second file disagrees with the first about a game; a snapshot must not swap them."""
    folder = f"{scratch}/feed"
    schema = "game_id string, season int, home_team string"
    first = spark.createDataFrame([("g", 2024, "A")], schema)
    more = spark.createDataFrame([("g", 2024, "B")] + [(f"x{i}", 2024, "C" * 50) for i in range(3000)], schema)
    path = tables.table_path(folder, tables.SCHEDULES)
    first.coalesce(1).write.parquet(f"{path}/part=0")
    more.coalesce(1).write.parquet(f"{path}/part=1")
    pinned = dataset.games_table(jobs.snapshots.load_schedules(spark, folder, f"{scratch}/snapshots", [2024]))
    assert rows(pinned.where("game_id = 'g'"), "home_team") == [("A",)]
    assert rows(dataset.games_table(tables.read_table(spark, folder, tables.SCHEDULES)).where("game_id = 'g'"), "home_team") == [("A",)]
