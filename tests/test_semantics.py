"""Edge cases of the panel semantics that the example cases do not reach."""

from pyspark.sql import functions as F

from panelcast.models import frame, projection
from panelcast.operators import enrich, history
from panelcast.plans import dataset
from tests.conftest import rows

PTS = "player_id string, season int, week int, stat_id long, ppr_points double"


def test_label_crosses_seasons_and_gaps(spark):
    df = spark.createDataFrame([("A", 2023, 18, 1, 7.0), ("A", 2024, 3, 2, 9.0)], PTS)
    out = history.add_next_game_label(df)
    assert rows(out, "season", "next_week_ppr_points") == [(2023, 9.0), (2024, None)]


def test_stat_id_breaks_ties_within_a_week(spark):
    df = spark.createDataFrame([("P", 2024, 1, 20, 2.0), ("P", 2024, 1, 10, 1.0), ("P", 2024, 2, 5, 3.0)], PTS)
    out = history.add_next_game_label(df)
    assert rows(out, "stat_id", "next_week_ppr_points") == [(5, None), (10, 2.0), (20, 3.0)]


def _games(n_by_season):
    out, sid = [], 0
    for season, n in n_by_season:
        for w in range(1, n + 1):
            sid += 1
            out.append(("A", season, w, sid, float(sid)))
    return out


def test_gate_counts_labelled_rows(spark):
    df = spark.createDataFrame(_games([(2024, 4)]), PTS)
    assert history.labelled_history(df, min_games=4).count() == 0


def test_gate_keeps_labels_from_removed_seasons(spark):
    df = spark.createDataFrame(_games([(2022, 4), (2023, 1), (2024, 5)]), PTS)
    out = history.labelled_history(df, min_games=4)
    got = {(r["season"], r["week"]): r for r in out.collect()}
    assert (2023, 1) not in got
    assert got[(2022, 4)]["next_week_ppr_points"] == 5.0        # from the 2023 game
    assert got[(2024, 1)]["ppr_points_prev_week"] == 4.0        # skips the gated 2023 game


def test_rolling_counts_rows_not_values(spark):
    vals = [10.0, None, 30.0, None, None, None, 70.0]
    df = spark.createDataFrame([("A", 2024, i + 1, i, v) for i, v in enumerate(vals)], PTS)
    out = history.add_history_features(df)
    assert [r["ppr_points_rolling_3"] for r in out.orderBy("week").collect()] == \
        [None, 10.0, 10.0, 20.0, 30.0, 30.0, None]


def test_points_null_when_any_input_null(spark):
    df = spark.createDataFrame([(5, None, 1)], "rec int, rec_yds int, rec_td int")
    assert dataset.add_ppr_points(df).first()["ppr_points"] is None


def test_dome_and_home_flags(spark):
    games = spark.createDataFrame([("g1", "KC", "DOME"), ("g2", "KC", "closed"), ("g3", "KC", None)],
                                  "game_id string, home_team string, roof string")
    facts = spark.createDataFrame([(1, "g1", "KC"), (2, "g2", "KC"), (3, "g3", "KC"), (4, "g9", "KC")],
                                  "id int, game_id string, team string")
    out = enrich.schedule_context(facts, enrich.schedule_dedupe(games))
    assert rows(out, "id", "is_home", "is_dome") == [(1, 1, 1), (2, 1, 0), (3, 1, 0), (4, None, 0)]


def test_negative_return_yards_count_as_no_activity(spark):
    from panelcast.operators.filters import drop_return_only_rows
    df = spark.createDataFrame([(0, -4)], "targets int, punt_return_yards int")
    assert drop_return_only_rows(df).count() == 1


def test_position_lookup_drops_unknown_players(spark):
    stats = spark.createDataFrame([(1, "A"), (2, "Z")], "stat_id long, player_id string")
    players = spark.createDataFrame([("A", "WR"), ("A", "WR"), ("A", "TE")], "gsis_id string, pos string")
    out = enrich.position_lookup(stats, players, "player_id")
    assert rows(out, "stat_id", "position") == [(1, "TE"), (1, "WR")]


def test_opportunity_fallback_takes_first_eight_numeric(spark):
    cols = ", ".join(f"c{i} double" for i in range(10))
    opp = spark.createDataFrame([], "player_id string, season int, week int, note string, " + cols)
    assert enrich.pick_opportunity_columns(opp) == [f"c{i}" for i in range(8)]


def test_schedule_dedupe_keeps_first_stored_row(spark, scratch):
    from panelcast.sources.tables import with_stored_order
    path = f"{scratch}/sched.parquet"
    spark.createDataFrame([("g1", "KC", 1.0), ("g1", "KC", 101.0), ("g2", "NE", 2.0)],
                          "game_id string, home_team string, spread_line double").coalesce(1) \
        .write.parquet(path)
    games = enrich.schedule_dedupe(with_stored_order(spark.read.parquet(path)))
    assert rows(games, "game_id", "spread_line") == [("g1", 1.0), ("g2", 2.0)]


def test_projection_drops_player_with_incomplete_latest_row(spark):
    schema = ("stat_id long, player_id string, season int, week int, season_type string, "
              "ppr_points_rolling_3 double, x double, next_week_ppr_points double")
    data = spark.createDataFrame([
        (1, "A", 2024, 3, "REG", 5.0, 1.0, 2.0),
        (2, "A", 2024, 4, "REG", None, 1.0, 2.0),   # latest before week 6, incomplete
        (3, "B", 2024, 4, "REG", 5.0, 1.0, 2.0),
        (4, "B", 2024, 6, "REG", 5.0, 1.0, 2.0),    # not before the cutoff
    ], schema)
    assert rows(projection.projection_candidates(data), "player_id", "stat_id") == [("B", 3)]


def test_complete_cases_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0, float("nan"), 2.0), (2, 1.0, 3.0, 2.0)],
                               "stat_id long, ppr_points_rolling_3 double, f double, next_week_ppr_points double")
    assert rows(frame.complete_cases(df), "stat_id") == [(2,)]


def test_future_games_do_not_leak_into_features(spark):
    base = [("A", 2024, w, w, float(w)) for w in range(1, 9)]
    changed = [r if r[2] != 6 else ("A", 2024, 6, 6, 99.0) for r in base]
    feats = [c for c in history.add_history_features(spark.createDataFrame(base, PTS)).columns
             if c.endswith(("_prev_week", "_rolling_3", "_rolling_5", "_minus_roll3"))]

    def by_week(data):
        out = history.add_history_features(history.add_next_game_label(spark.createDataFrame(data, PTS)))
        return {r["week"]: r for r in out.collect()}

    a, b = by_week(base), by_week(changed)
    for week in range(1, 6):
        assert all(a[week][c] == b[week][c] for c in feats)
    assert a[5]["next_week_ppr_points"] != b[5]["next_week_ppr_points"]
    assert all(a[w]["next_week_ppr_points"] == b[w]["next_week_ppr_points"] for w in range(1, 5))


def test_unwanted_versions_still_outdate_wanted_ones(spark):
    from panelcast.operators.current import current_rows, current_rows_where
    lines = spark.createDataFrame(
        [(1, 1, "WR", 5), (1, 2, "TE", 6), (2, 1, "TE", 1), (2, 2, "WR", 2), (3, 1, "WR", None), (3, 1, "WR", None), (4, 1, None, 9),
         (5, 2, "WR", 7), (5, 1, None, 8), (None, 1, "WR", 3)], "stat_id long, revision int, position string, targets int")
    wanted = F.col("position") == "WR"
    found = current_rows_where(lines, wanted)
    assert found.columns == lines.columns
    assert rows(found) == rows(current_rows(lines).where(wanted))
    assert rows(found, "stat_id", "targets") == [(2, 2), (3, None), (5, 7), (None, 3)]
