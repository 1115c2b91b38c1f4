"""Plan-shape checks: shuffles, pushdown and JVM-side execution of the panel build."""

import os
import re

import pytest

from panelcast.operators import sequence
from panelcast.operators.current import current_stat_lines
from panelcast.plans import dataset
from panelcast.sources import tables


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_history_stage_shuffles_once_by_player(spark, folder, capsys):
    stats = tables.in_seasons(tables.read_table(spark, folder, tables.PLAYER_STATS), [2021, 2022])
    built, _ = dataset.build_dataset(dataset.Sources(stats), min_games=4, hot_rows=None)
    plan = _plan(built, capsys)
    assert len(re.findall(r"hashpartitioning\(player_id", plan)) == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert re.search(r"PushedFilters: \[.*In\(season", plan)


def test_dedupe_limits_copies_before_the_shuffle(spark, folder, capsys):
    plan = _plan(current_stat_lines(tables.read_table(spark, folder, tables.PLAYER_STATS)), capsys)
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and partial > 0


def test_column_pruning_reaches_the_scan(spark, folder, capsys):
    stats = tables.read_table(spark, folder, tables.PLAYER_STATS)
    built, _ = dataset.build_dataset(dataset.Sources(stats), min_games=None, hot_rows=None)
    plan = _plan(built.select("stat_id", "next_week_ppr_points"), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "headshot_url" not in schema and "passing_yards" not in schema



def test_long_players_are_split_with_the_panels_columns_only(spark, data_root, monkeypatch):
    split, seen = sequence.split_by_keys, []
    monkeypatch.setattr(sequence, "split_by_keys", lambda df, *rest: seen.append(set(df.columns)) or split(df, *rest))
    stats = tables.read_table(spark, f"{data_root}/sf0.001", tables.PLAYER_STATS)
    dataset.build_dataset(dataset.Sources(stats), min_games=None, hot_rows=20)
    dataset.build_all_positions(dataset.Sources(stats), hot_rows=20)
    assert len(seen) == 2
    assert all("ppr_points" in columns and not columns & {"headshot_url", "passing_yards", "revision"} for columns in seen)
