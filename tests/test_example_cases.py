"""Worked examples of the panel operators: scores, filters, labels, joins and snapshots."""

import pytest
from panelcast.operators import enrich, filters, history
from panelcast.plans import dataset
from panelcast.sources import snapshots
from tests.conftest import rows


def test_ppr_points_example(spark):
    df = spark.createDataFrame([(7, 123, 2)], "rec long, rec_yds long, rec_td long")
    assert dataset.add_ppr_points(df).first()["ppr_points"] == pytest.approx(31.3)


def test_position_filter_keeps_exact_receivers(spark):
    df = spark.createDataFrame([("WR",), ("wr",), ("TE",), (None,), ("WR ",)], "position string")
    assert filters.position_filter(df).count() == 1


@pytest.mark.parametrize("targets,kick,kept", [(1, 61, True), (0, 8, False), (0, 0, True), (2, 0, True)])
def test_return_only_rows(spark, targets, kick, kept):
    df = spark.createDataFrame([(targets, kick)], "targets long, kickoff_return_yards long")
    assert filters.drop_return_only_rows(df).count() == (1 if kept else 0)


def test_weeks_stay_where_the_feed_has_no_return_game(spark):
    weeks = [("quiet", 0, 0), ("busy", 9, 104), ("unknown", None, None)]
    df = spark.createDataFrame(weeks, "player_name string, targets int, receiving_yards int")
    assert rows(filters.drop_return_only_rows(df)) == sorted(weeks)


def test_receiver_view_has_one_order_of_columns(spark):
    from panelcast.plans.exports import receiver_view
    df = spark.createDataFrame([(0.21, 8, "CHI", 1, "Oak", 2021)],
                               "target_share double, week int, team string, carries_inside_5 int, player_name string, season int")
    view = receiver_view(df)
    assert view.columns == ["player_name", "season", "week", "team", "target_share"]
    assert view.first() == ("Oak", 2021, 8, "CHI", 0.21)


def test_long_receiving_names_become_short_and_keep_their_values(spark):
    df = spark.createDataFrame([("Ito", 11, 3, -4)], "player_name string, receiving_tds int, receptions int, receiving_yards int")
    out = dataset.normalize_receiving_columns(df)
    assert out.select("player_name", "rec", "rec_yds", "rec_td").first() == ("Ito", 3, -4, 11)


def test_a_short_name_in_use_is_never_overwritten(spark):
    df = spark.createDataFrame([(12, 140)], "receiving_yards int, rec_yds int")
    assert dataset.normalize_receiving_columns(df).first().asDict() == {"receiving_yards": 12, "rec_yds": 140}


LABEL_SCHEMA = "player_id string, season long, week long, ppr_points double"


def test_labels_within_player(spark):
    df = spark.createDataFrame([("north", 2019, 17, 3.5), ("south", 2019, 4, 0.0), ("north", 2020, 2, 11.25),
                                ("south", 2019, 9, -1.0), ("north", 2019, 16, 8.0)], LABEL_SCHEMA)
    out = history.add_next_game_label(df)
    assert rows(out, "player_id", "week", "next_week_ppr_points") == [
        ("north", 2, None), ("north", 16, 3.5), ("north", 17, 11.25), ("south", 4, -1.0), ("south", 9, None)]


def test_labels_ignore_input_order(spark):
    df = spark.createDataFrame([("north", 2021, 9, 4.5), ("north", 2021, 3, 6.0)], LABEL_SCHEMA)
    out = history.add_next_game_label(df)
    assert rows(out, "week", "next_week_ppr_points") == [(3, 4.5), (9, None)]


def test_labels_need_keys(spark):
    with pytest.raises(ValueError):
        history.add_next_game_label(spark.createDataFrame([(1.0,)], "ppr_points double"))


def test_labels_need_points(spark):
    df = spark.createDataFrame([("A", 2024, 1)], "player_id string, season long, week long")
    with pytest.raises(ValueError):
        history.add_next_game_label(df)


def test_drop_rows_without_label(spark):
    df = spark.createDataFrame([(None,), (-2.0,), (0.0,), (None,)], "next_week_ppr_points double")
    assert rows(filters.labelled_rows(df)) == [(-2.0,), (0.0,)]


def test_build_from_stat_lines_to_labelled_rows(spark):
    # One catch and no touchdown in each game, so a game scores 1 + yards / 10.
    yards = {"long": [0, 30, 60, 0, 90, 120], "short": [10, 10]}
    stats = spark.createDataFrame(
        [(player, 2018, 2 * game + 1, "WR", 1, y, 0, 3) for player, games in yards.items() for game, y in enumerate(games)],
        "player_id string, season int, week int, position string, rec int, rec_yds int, rec_td int, targets int")
    built, _ = dataset.build_dataset(dataset.Sources(stats))
    got = rows(built, "player_id", "week", "ppr_points", "next_week_ppr_points", "ppr_points_prev_week", "ppr_points_rolling_3")
    # The last game has no label, and a player of two games is too new to learn from.
    assert got == [("long", 1, 1.0, 4.0, None, None), ("long", 3, 4.0, 7.0, 1.0, 1.0), ("long", 5, 7.0, 1.0, 4.0, 2.5),
                   ("long", 7, 1.0, 10.0, 7.0, 4.0), ("long", 9, 10.0, 13.0, 1.0, 4.0)]


def test_schedule_context_of_known_and_unknown_games(spark):
    games = spark.createDataFrame(
        [("final", "OAK", "ELM", "Retractable Dome", 51.0), ("opener", "ELM", "FIR", None, None)],
        "game_id string, home_team string, away_team string, roof string, total_line double")
    lines = spark.createDataFrame([("final", "ELM"), ("final", "OAK"), ("opener", "ELM"), ("opener", None), ("lost", "FIR")],
                                  "game_id string, team string")
    out = enrich.schedule_context(lines, enrich.schedule_dedupe(games))
    assert rows(out, "game_id", "team", "is_home", "is_dome", "total_line") == [
        ("final", "ELM", 0, 1, 51.0), ("final", "OAK", 1, 1, 51.0), ("lost", "FIR", None, 0, None),
        ("opener", "ELM", 1, 0, None), ("opener", None, None, 0, None)]
    assert enrich.schedule_context(lines.drop("game_id"), games).columns == ["team"]


def test_opportunity_values_reach_only_their_own_week(spark):
    weeks = spark.createDataFrame([("ito", 2016, week) for week in (3, 4)], "player_id string, season int, week int")
    usage = spark.createDataFrame([(4, "ito", 0.75, 2016, "late"), (5, "ito", 0.5, 2016, "bye")],
                                  "week long, player_id string, snap_rate double, season long, remark string")
    joined, picks = enrich.opportunity_join(weeks, usage)
    assert picks == ["snap_rate"] and "remark" not in joined.columns
    assert rows(joined, "week", "snap_rate") == [(3, None), (4, 0.75)]
    # Once a column is named as a projection, numeric columns without such a name stay out.
    projected = usage.withColumn("catch_proj", usage.snap_rate * 8)
    joined, picks = enrich.opportunity_join(weeks, projected)
    assert picks == ["catch_proj"] and rows(joined, "week", "catch_proj") == [(3, None), (4, 6.0)]
    assert "snap_rate" not in joined.columns
    unkeyed = weeks.drop("week")
    assert enrich.opportunity_join(unkeyed, usage) == (unkeyed, [])


def test_a_snapshot_keeps_the_first_state_of_a_changing_source(spark, scratch):
    states = iter([["spring", "summer"], ["autumn"]])
    fetch = lambda: spark.createDataFrame([(x,) for x in next(states)], "season string")
    path = snapshots.snapshot_path(scratch, "almanac", [2015, 2012])
    assert path.endswith("/almanac_2012-2015.parquet") and not snapshots.is_complete(spark, path)
    for _ in range(3):
        assert rows(snapshots.read_through(spark, path, fetch)) == [("spring",), ("summer",)]
    assert snapshots.is_complete(spark, path) and next(states) == ["autumn"]
    assert snapshots.snapshot_name("almanac") == "almanac"


def test_a_table_written_by_another_job_serves_as_snapshot(spark, scratch):
    path = snapshots.snapshot_path(scratch, "almanac", [2015])
    spark.createDataFrame([("winter",)], "season string").write.parquet(path)
    # The iterator is empty, so reading the source would fail.
    assert rows(snapshots.read_through(spark, path, lambda: next(iter([])))) == [("winter",)]


def test_missing_opportunity_source_is_reported_not_fatal(spark, scratch):
    from panelcast.plans import jobs
    empty_source = f"{scratch}/no_tables"
    assert snapshots.load_ff_opportunity(spark, empty_source, f"{scratch}/snap", [2024]) is None
    assert jobs.snapshot_ff_opportunity(spark, empty_source).count() == 0


def test_snapshot_ignores_a_stopped_write(spark, scratch):
    path = snapshots.snapshot_path(scratch, "stats", [2022])
    # A made-up partial attempt: part files without the completion marker.
    spark.createDataFrame([(7,)], "a long").write.parquet(f"{path}/attempt-0-partial")
    import os
    os.remove(f"{path}/attempt-0-partial/_SUCCESS")
    assert not snapshots.is_complete(spark, path)
    got = snapshots.read_through(spark, path, lambda: spark.createDataFrame([(1,)], "a long"))
    assert rows(got) == [(1,)] and snapshots.is_complete(spark, path)
    assert os.path.isdir(f"{path}/attempt-0-partial")


def test_build_fails_naming_a_missing_stat_requirement(spark):
    from panelcast.sources.schema_check import MissingColumnError
    stats = spark.createDataFrame([("A", 2024, 1, "WR", 5, 50)],
                                  "player_id string, season int, week int, position string, rec int, rec_yds int")
    with pytest.raises(MissingColumnError, match="touchdowns"):
        dataset.build_dataset(dataset.Sources(stats))


def test_enrichment_source_failing_its_check_is_skipped(spark):
    stats = spark.createDataFrame(
        [(i, "A", 2024, w, "WR", "g1", "KC", 5, 50, 1, 7) for i, w in enumerate(range(1, 7))],
        "stat_id long, player_id string, season int, week int, position string, game_id string, "
        "team string, rec int, rec_yds int, rec_td int, targets int")
    no_game_id = spark.createDataFrame([("KC", 3.0)], "home_team string, spread_line double")
    built, _ = dataset.build_dataset(dataset.Sources(stats, no_game_id), min_games=None)
    assert "is_home" not in built.columns and built.count() == 5


def test_schema_check_resolves_aliases(spark):
    from panelcast.sources.schema_check import check_sources
    players = spark.createDataFrame([], "gsis_id string, pos string")
    got = {(r["table_name"], r["requirement"]): (r["resolved_column"], r["ok"])
           for r in check_sources(spark, {"players": players}).collect()}
    assert got[("players", "player_key")] == ("gsis_id", True)
    assert got[("players", "position")] == ("pos", True)
    assert got[("schedules", "game_id")] == (None, False)
