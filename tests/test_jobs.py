"""Laws of the named jobs on the sf0.01 tables."""

import os
import re

import pytest
from pyspark.sql import functions as F
from panelcast.operators import sequence
from panelcast.plans import dataset, jobs
from panelcast.session import HOT_ROWS_CONF
from tests.conftest import rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def run(spark, folder):
    return jobs.modelling_run(spark, folder)


def test_time_split_follows_seasons(spark, folder):
    got = rows(jobs.time_split(spark, folder).groupBy("split").agg(F.min("season"), F.max("season")))
    assert got == [("test", 2023, 2024), ("train", 2015, 2021), ("validation", 2022, 2022)]


def test_metrics_and_grids(spark, folder, run):
    m = {r["split"]: r for r in jobs.regression_metrics(spark, folder).collect()}
    assert sum(r["rows"] for r in m.values()) == run.frame.count()
    assert all(r["mae"] <= r["rmse"] for r in m.values())
    for grid in (jobs.prediction_grid(spark, folder), jobs.ridge_prediction_grid(spark, folder)):
        cells = grid.collect()
        assert sum(c["rows"] for c in cells) == run.split("test").count()
        assert len({(c["actual_min"], c["actual_max"]) for c in cells}) == 1


def test_projections_rank_candidates(spark, folder):
    proj = jobs.weekly_projections(spark, folder).collect()
    cands = {r["player_id"] for r in jobs.projection_candidates(spark, folder).collect()}
    preds = [r["pred_next_week_ppr_ridge"] for r in proj]
    assert len(proj) == min(25, len(cands)) and preds == sorted(preds, reverse=True)
    assert {r["player_id"] for r in proj} <= cands
    assert all((r["season"], r["week"]) < (2024, 6) for r in proj)


def test_sample_size(spark, folder, run):
    assert jobs.bounded_sample(spark, folder).count() == min(800, run.split("test").count())


def test_exports_agree_with_the_build(spark, folder):
    built = jobs.training_dataset(spark, folder)
    assert rows(jobs.csv_export(spark, folder)) == rows(built)
    order = [r["panel_order"] for r in jobs.sorted_panel(spark, folder).collect()]
    assert sorted(order) == list(range(1, built.count() + 1))
    wr = jobs.datasets_by_position(spark, folder).filter(F.col("position") == "WR").drop("position")
    assert rows(wr) == rows(built)
    both = jobs.train_eval_export(spark, folder)
    evals = both.filter(F.col("dataset") == "eval").drop("dataset")
    alone = dataset.training_dataset(spark, folder, jobs.snapshot_dir(spark, folder), [2025], "WR", None)
    assert rows(evals) == rows(alone)
    assert len(jobs.exploration_view(spark, folder).columns) == 41


def test_hot_player_path_builds_the_same_dataset(spark, folder):
    snap = jobs.snapshot_dir(spark, folder)
    plain = dataset.training_dataset(spark, folder, snap, hot_rows=None)
    split = dataset.training_dataset(spark, folder, snap, hot_rows=100, blocks=5)
    assert rows(split) == rows(plain)


def test_session_sets_the_hot_player_threshold(spark, folder):
    from panelcast.session import HOT_ROWS_CONF, hot_rows
    assert hot_rows(spark, 7) == 7
    plain = jobs.training_dataset(spark, folder)
    spark.conf.set(HOT_ROWS_CONF, "100")
    try:
        assert hot_rows(spark, 7) == 100
        assert rows(jobs.training_dataset(spark, folder)) == rows(plain)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)


@pytest.mark.parametrize("name, most", [("momentum", 5), ("lag_features", 13), ("rolling_features", 11), ("next_game_label", 5),
                                        ("labelled_rows", 5), ("min_games_gate", 5)])
def test_history_jobs_split_long_players_once_with_few_columns(spark, data_root, monkeypatch, name, most):
    split, seen = sequence.split_by_keys, []
    monkeypatch.setattr(sequence, "split_by_keys", lambda df, *rest: seen.append(len(df.columns)) or split(df, *rest))
    spark.conf.set(HOT_ROWS_CONF, "60")
    try:
        getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
    assert len(seen) == 1 and seen[0] <= most


@pytest.mark.parametrize("name, most", [("lag_features", 15), ("rolling_features", 13), ("next_game_label", 7), ("labelled_rows", 7)])
def test_versions_are_compared_without_columns_that_only_choose_lines(spark, data_root, capsys, name, most):
    getattr(jobs, name)(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    moved = re.findall(r"Input \[(\d+)\]: .*\nArguments: hashpartitioning\(stat_id", capsys.readouterr().out)
    assert moved and max(map(int, moved)) <= most


def test_the_context_study_works_out_receiver_lines_once(spark, folder, run, monkeypatch):
    lines, studied, seen = jobs._receiver_lines, {}, []
    monkeypatch.setattr(jobs, "_receiver_lines", lambda *args: seen.append(args) or lines(*args))
    monkeypatch.setattr("panelcast.models.studies.context_study", lambda _, rows, *rest: studied.update(rows=rows))
    jobs.context_feature_study(spark, folder)
    assert len(seen) == 1
    apart = jobs.opponent_context(spark, folder).join(jobs.team_offense_context(spark, folder).drop("player_id", "season", "week"), "stat_id")
    apart = apart.join(jobs.injury_report_features(spark, folder).select("stat_id", "report_status", "practice_status"), "stat_id")
    added = ["stat_id", *(c for c in apart.columns if c.startswith(("opponent_ppr", "team_"))), "report_status", "practice_status"]
    assert rows(studied["rows"], *added) == rows(apart.join(run.frame.select("stat_id"), "stat_id"), *added)
