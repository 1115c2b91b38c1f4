"""Plain-SQL statements (DuckDB dialect) of the exactly determined panel queries.

They restate the Spark jobs of :mod:`panelcast.plans.jobs` over the source tables
registered as views under their own names, and serve as independent checks of them.
Literals are cast to DOUBLE because a bare ``0.1`` is a decimal in SQL text. Queries that
depend on stored row order (the schedule dedupe and everything joined to it, since copies
of a game may disagree) or on fitted models have no statement.
"""

from __future__ import annotations

# Current stat lines: highest revision per stat_id.
CURRENT = """
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stat_id ORDER BY revision DESC) AS _rn
    FROM player_stats) WHERE _rn = 1)"""

# Receiver lines with PPR points: position 'WR', return-only weeks dropped.
RECEIVER_POINTS = CURRENT + """,
wr AS (
  SELECT * FROM cur
  WHERE position = 'WR'
    AND ((coalesce(targets, 0) + coalesce(receptions, 0) + coalesce(carries, 0)) > 0
         OR NOT ((coalesce(kickoff_return_yards, 0) + coalesce(kickoff_return_tds, 0)
                  + coalesce(punt_return_yards, 0) + coalesce(punt_return_tds, 0)) > 0))),
pts AS (
  SELECT *, receptions * CAST(1.0 AS DOUBLE) + receiving_yards * CAST(0.1 AS DOUBLE)
            + receiving_tds * CAST(6.0 AS DOUBLE) AS ppr_points
  FROM wr),
lab AS (
  SELECT *, lead(ppr_points) OVER (PARTITION BY player_id ORDER BY season, week, stat_id)
            AS next_week_ppr_points
  FROM pts),
kept AS (SELECT * FROM lab WHERE next_week_ppr_points IS NOT NULL)"""

_W = "OVER (PARTITION BY player_id ORDER BY season, week, stat_id"


def _lag(src: str, name: str) -> str:
    return f"lag({src}) {_W}) AS {name}_prev_week"


def _roll(src: str, name: str, k: int) -> str:
    return f"avg({src}) {_W} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS {name}_rolling_{k}"


FEATURES = RECEIVER_POINTS + """,
feat AS (
  SELECT *,
    """ + ",\n    ".join([
    _lag("ppr_points", "ppr_points"), _lag("receptions", "rec"), _lag("targets", "targets"),
    _lag("receiving_yards", "rec_yds"), _lag("receiving_tds", "rec_td"),
    _lag("target_share", "target_share"), _lag("air_yards_share", "air_yards_share"),
    _lag("wopr", "wopr"), _lag("receiving_air_yards", "receiving_air_yards"),
    *[_roll(src, name, k) for src, name in (
        ("ppr_points", "ppr_points"), ("receiving_yards", "rec_yds"), ("targets", "targets"),
        ("target_share", "target_share"), ("air_yards_share", "air_yards_share"),
        ("wopr", "wopr"), ("receiving_air_yards", "receiving_air_yards")) for k in (3, 5)],
]) + """
  FROM kept)"""

CURRENT_STAT_LINES_SQL = "WITH" + CURRENT + "\nSELECT * FROM cur"

NORMALIZE_RECEIVING_COLUMNS_SQL = "WITH" + CURRENT + """
SELECT * RENAME (receptions AS rec, receiving_yards AS rec_yds, receiving_tds AS rec_td) FROM cur"""

POSITION_FILTER_SQL = "WITH" + CURRENT + "\nSELECT * FROM cur WHERE position = 'WR'"

DROP_RETURN_ONLY_ROWS_SQL = "WITH" + CURRENT + """
SELECT * RENAME (receptions AS rec, receiving_yards AS rec_yds, receiving_tds AS rec_td) FROM cur
WHERE (coalesce(targets, 0) + coalesce(receptions, 0) + coalesce(carries, 0)) > 0
   OR NOT ((coalesce(kickoff_return_yards, 0) + coalesce(kickoff_return_tds, 0)
            + coalesce(punt_return_yards, 0) + coalesce(punt_return_tds, 0)) > 0)"""

WR_COLUMN_VIEW_SQL = "WITH" + CURRENT + """
SELECT player_id, player_name, player_display_name, position, position_group, headshot_url,
       season, week, season_type, game_id, team, opponent_team, fantasy_points_ppr,
       fantasy_points, targets, receptions, receiving_yards, receiving_tds, receiving_fumbles,
       receiving_fumbles_lost, receiving_air_yards, receiving_yards_after_catch,
       receiving_first_downs, receiving_epa, receiving_2pt_conversions, target_share,
       air_yards_share, wopr, racr, carries, rushing_yards, rushing_tds, rushing_fumbles,
       rushing_fumbles_lost, rushing_first_downs, rushing_epa, rushing_2pt_conversions,
       kickoff_return_yards, kickoff_return_tds, punt_return_yards, punt_return_tds
FROM cur WHERE position = 'WR'"""

EXPLORATION_VIEW_SQL = WR_COLUMN_VIEW_SQL + " AND season IN (2023, 2024)"

PPR_POINTS_SQL = "WITH" + CURRENT + """
SELECT stat_id, receptions, receiving_yards, receiving_tds,
       receptions * CAST(1.0 AS DOUBLE) + receiving_yards * CAST(0.1 AS DOUBLE)
       + receiving_tds * CAST(6.0 AS DOUBLE) AS ppr_points
FROM cur"""

NEXT_GAME_LABEL_SQL = "WITH" + RECEIVER_POINTS + """
SELECT stat_id, player_id, season, week, ppr_points, next_week_ppr_points FROM lab"""

LABELLED_ROWS_SQL = "WITH" + RECEIVER_POINTS + """
SELECT stat_id, player_id, season, week, ppr_points, next_week_ppr_points FROM kept"""

LAG_FEATURES_SQL = "WITH" + FEATURES + """
SELECT stat_id, ppr_points_prev_week, rec_prev_week, targets_prev_week, rec_yds_prev_week,
       rec_td_prev_week, target_share_prev_week, air_yards_share_prev_week, wopr_prev_week,
       receiving_air_yards_prev_week
FROM feat"""

ROLLING_FEATURES_SQL = "WITH" + FEATURES + """
SELECT stat_id, ppr_points_rolling_3, ppr_points_rolling_5, rec_yds_rolling_3, rec_yds_rolling_5,
       targets_rolling_3, targets_rolling_5, target_share_rolling_3, target_share_rolling_5,
       air_yards_share_rolling_3, air_yards_share_rolling_5, wopr_rolling_3, wopr_rolling_5,
       receiving_air_yards_rolling_3, receiving_air_yards_rolling_5
FROM feat"""

MOMENTUM_SQL = "WITH" + FEATURES + """
SELECT stat_id, ppr_points_prev_week, ppr_points_rolling_3,
       ppr_points_prev_week - ppr_points_rolling_3 AS ppr_points_minus_roll3
FROM feat"""

LABELLED_PANEL_SQL = "WITH" + FEATURES + """
SELECT stat_id, player_id, player_name, player_display_name, season, week, season_type, team,
       opponent_team, ppr_points, ppr_points_prev_week,
       ppr_points_prev_week - ppr_points_rolling_3 AS ppr_points_minus_roll3,
       rec_prev_week, targets_prev_week, rec_yds_prev_week, rec_td_prev_week,
       target_share_prev_week, air_yards_share_prev_week, wopr_prev_week,
       receiving_air_yards_prev_week, ppr_points_rolling_3, ppr_points_rolling_5,
       rec_yds_rolling_3, rec_yds_rolling_5, targets_rolling_3, targets_rolling_5,
       target_share_rolling_3, target_share_rolling_5, air_yards_share_rolling_3,
       air_yards_share_rolling_5, wopr_rolling_3, wopr_rolling_5, receiving_air_yards_rolling_3,
       receiving_air_yards_rolling_5, next_week_ppr_points
FROM feat"""

MIN_GAMES_GATE_SQL = "WITH" + RECEIVER_POINTS + """
SELECT stat_id, player_id, season, week FROM (
  SELECT *, count(*) OVER (PARTITION BY player_id, season) AS games FROM kept
) WHERE games >= 4"""

GAMES_PER_PLAYER_SEASON_SQL = "WITH" + RECEIVER_POINTS + """
SELECT player_id, season, count(*) AS games FROM kept
GROUP BY player_id, season HAVING count(*) >= 4"""

DISTINCT_PLAYER_POSITIONS_SQL = "SELECT DISTINCT gsis_id, position FROM players"

OPPORTUNITY_JOIN_SQL = "WITH" + CURRENT + """
SELECT c.stat_id, c.player_id, c.season, c.week, o.rec_fantasy_points_exp,
       o.rush_fantasy_points_exp, o.total_fantasy_points_exp, o.total_fantasy_points_diff,
       o.expected_air_yards, o.opportunity_share, o.xp_added, o.proj_points_week
FROM cur c LEFT JOIN ff_opportunity o
  ON c.player_id = o.player_id AND c.season = o.season AND c.week = o.week"""

# Copies of a game must agree on day and time: SQL over the table does not see its stored order.
PLAYER_FACTS_AT_KICKOFF_SQL = "WITH" + CURRENT + """,
starts AS (
  SELECT game_id, any_value(try_cast(trim(gameday) AS date)) AS day,
         any_value(try_cast(trim(gameday) || ' ' || trim(gametime) AS timestamp)) AS kickoff
  FROM schedules GROUP BY game_id
),
versions AS (SELECT DISTINCT gsis_id, position, status, weight, rookie_season, birth_date, updated_at FROM players)
SELECT c.stat_id, c.player_id, c.season, c.week, v.position AS roster_position, v.status, v.weight, v.rookie_season,
       date_diff('day', v.birth_date, s.day)::int AS age_days, v.updated_at AS facts_updated_at
FROM cur c LEFT JOIN starts s ON c.game_id = s.game_id
ASOF LEFT JOIN versions v ON c.player_id = v.gsis_id AND s.kickoff > v.updated_at"""

STAT_LINE_AUDIT_SQL = "WITH" + CURRENT + """,
repeated AS (SELECT player_id, season, week FROM cur GROUP BY ALL HAVING count(*) > 1),
found AS (
  SELECT season, unnest([
    CASE WHEN player_id NOT IN (SELECT gsis_id FROM players) THEN 'unknown_player' END,
    CASE WHEN game_id NOT IN (SELECT game_id FROM schedules) THEN 'unknown_game'
         WHEN NOT EXISTS (SELECT 1 FROM schedules s WHERE s.game_id = cur.game_id AND cur.team IN (s.home_team, s.away_team))
         THEN 'wrong_team' END,
    CASE WHEN (player_id, season, week) IN (SELECT (player_id, season, week) FROM repeated) THEN 'repeated_week' END,
    CASE WHEN position IS NULL THEN 'no_position' END,
    CASE WHEN position <> 'WR' AND upper(trim(position)) = 'WR' THEN 'untidy_receiver' END,
    CASE WHEN receptions IS NULL OR receiving_yards IS NULL OR receiving_tds IS NULL THEN 'no_points' END,
    CASE WHEN receptions > targets THEN 'catches_above_targets' END]) AS finding
  FROM cur),
totals AS (SELECT season, count(*) AS total FROM cur GROUP BY season)
SELECT season, finding, count(*) AS lines, count(*) / any_value(total) AS share
FROM found JOIN totals USING (season) WHERE finding IS NOT NULL GROUP BY season, finding"""

BY_QUERY = {
    "stat_line_audit": STAT_LINE_AUDIT_SQL,
    "player_facts_at_kickoff": PLAYER_FACTS_AT_KICKOFF_SQL,
    "current_stat_lines": CURRENT_STAT_LINES_SQL,
    "normalize_receiving_columns": NORMALIZE_RECEIVING_COLUMNS_SQL,
    "position_filter": POSITION_FILTER_SQL,
    "drop_return_only_rows": DROP_RETURN_ONLY_ROWS_SQL,
    "wr_column_view": WR_COLUMN_VIEW_SQL,
    "exploration_view": EXPLORATION_VIEW_SQL,
    "ppr_points": PPR_POINTS_SQL,
    "next_game_label": NEXT_GAME_LABEL_SQL,
    "labelled_rows": LABELLED_ROWS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "momentum": MOMENTUM_SQL,
    "labelled_panel": LABELLED_PANEL_SQL,
    "min_games_gate": MIN_GAMES_GATE_SQL,
    "games_per_player_season": GAMES_PER_PLAYER_SEASON_SQL,
    "distinct_player_positions": DISTINCT_PLAYER_POSITIONS_SQL,
    "opportunity_join": OPPORTUNITY_JOIN_SQL,
}
