"""What was known before a game: recent opponent and team form, and the injury report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.llm.storage import checkpointed
from panelcast.operators.as_of import latest_before
from panelcast.operators.enrich import broadcast_if_bounded

WEEKS = (3, 5)
PLAYER_FACTS = ("status", "weight", "rookie_season")
REPORT_COLUMNS = ("report_status", "practice_status", "report_primary_injury")


def trailing_form(weekly: DataFrame, team: str, totals: Sequence[str], prefix: str = "",
                  weeks: Sequence[int] = WEEKS) -> DataFrame:
    """``(team, season, week, <prefix><total>_rolling_<k>, ...)``: means over each team's last k weeks before.

    ``weekly`` has one row per team, season and week. A week whose first total is null has no
    values, so it is stepped over, but it still gets the means of the weeks before it.
    """
    weekly = checkpointed(weekly)  # a few rows for each team and season, read twice
    order = Window.partitionBy(team).orderBy("season", "week")
    names = [f"{prefix}{t}_rolling_{k}" for t in totals for k in weeks]
    until_now = [F.avg(t).over(order.rowsBetween(1 - k, 0)) for t in totals for k in weeks]
    keys = [team, "season", "week"]
    held = weekly.where(F.col(totals[0]).isNotNull()).select(*keys, *(c.alias(n) for c, n in zip(until_now, names)))
    empty = weekly.where(F.col(totals[0]).isNull()).select(*keys, *(F.lit(None).cast("double").alias(n) for n in names))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return held.union(empty).select(*keys, *(F.last(n, ignorenulls=True).over(before).alias(n) for n in names))


def opponent_context(receivers: DataFrame) -> DataFrame:
    """Receiver lines with the points their opponent allowed to receivers in its last weeks."""
    keys = ["opponent_team", "season", "week"]
    allowed = receivers.groupBy(*keys).agg(F.sum(naming.POINTS).alias("ppr_allowed"))
    form = trailing_form(allowed, "opponent_team", ["ppr_allowed"], "opponent_")
    return receivers.select("stat_id", "player_id", *keys).join(form, keys, "left").select(
        "stat_id", "player_id", "season", "week", "opponent_team", *form.columns[3:])


def team_offense_context(receivers: DataFrame, lines: DataFrame) -> DataFrame:
    """Receiver lines with their team's recent passing and rushing volume, from the ``lines`` of all positions."""
    keys = ["team", "season", "week"]
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    volume = {"targets": count("targets"), "carries": count("carries"),
              "yards": count("receiving_yards") + count("rushing_yards")}
    weekly = lines.groupBy(*keys).agg(*(F.sum(c).alias(name) for name, c in volume.items()))
    form = trailing_form(weekly, "team", list(volume), "team_")
    return receivers.select("stat_id", "player_id", *keys).join(form, keys, "left").select(
        "stat_id", "player_id", "season", "week", "team", *form.columns[3:])


def kickoffs(games: DataFrame) -> DataFrame:
    """``(game_id, kickoff)`` of deduplicated games; null where day and time do not read as one (UTC)."""
    # Spark reads a time zone only behind a time that has seconds.
    time = F.regexp_replace(F.trim("gametime"), r"^(\d+:\d+)$", "$1:00")
    text = F.concat(F.trim("gameday"), F.lit(" "), time, F.lit("Z"))
    return games.select("game_id", F.try_to_timestamp(text).alias("kickoff"))


def player_facts_at_kickoff(lines: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Stat lines with what the player dimension said about their player just before kickoff.

    ``games`` are deduplicated, with ``gameday`` and ``gametime``. A null in the latest version is kept, not
    filled from an older one. All facts are null without an earlier version or a readable kickoff.
    """
    days = kickoffs(games).join(games.select("game_id", F.try_to_date(F.trim("gameday")).alias("day")), "game_id")
    lines = lines.select("stat_id", "player_id", "season", "week", "game_id").join(broadcast_if_bounded(days), "game_id", "left")
    versions = players.select(F.col("gsis_id").alias("player_id"), "position", *PLAYER_FACTS, "birth_date", "updated_at")
    found = latest_before(lines, versions, ["player_id"], "kickoff", "updated_at")
    return found.select("stat_id", "player_id", "season", "week", F.col("version.position").alias("roster_position"),
                        *(f"version.{c}" for c in PLAYER_FACTS), F.date_diff("day", "version.birth_date").alias("age_days"),
                        F.col("version.updated_at").alias("facts_updated_at"))


def injury_report_features(receivers: DataFrame, games: DataFrame, injuries: DataFrame) -> DataFrame:
    """Receiver lines with the latest injury report of the player's week that was known before kickoff.

    Reports are matched once for each player, week and kickoff, so a player with very many lines
    does not multiply them.
    """
    keys = ["player_id", "season", "week"]
    lines = receivers.select("stat_id", *keys, "game_id").join(kickoffs(games), "game_id", "left")
    reports = injuries.select(F.col("gsis_id").alias("player_id"), "season", "week", "date_modified", *REPORT_COLUMNS).distinct()
    known = (lines.where("kickoff is not null").select(*keys, "kickoff").distinct().join(reports, keys)
             .where("date_modified < kickoff").groupBy(*keys, "kickoff")
             .agg(F.max(F.struct("date_modified", *REPORT_COLUMNS)).alias("report")))
    return lines.join(known, [*keys, "kickoff"], "left").select(
        "stat_id", *keys, *(F.col(f"report.{c}").alias(c) for c in REPORT_COLUMNS),
        F.col("report.date_modified").alias("reported_at"))


def injury_status_effect(panel: DataFrame, reports: DataFrame, unresolved: str = naming.UNRESOLVED_PLAYER) -> DataFrame:
    """Points under each injury and practice status against the same players' previous three games."""
    statuses = reports.select("stat_id", F.col("reported_at").isNotNull().alias("has_report"), "report_status", "practice_status")
    kept = panel.where((F.col("player_id") != unresolved) & F.col(naming.POINTS).isNotNull()
                       & F.col("ppr_points_rolling_3").isNotNull())
    return kept.join(statuses, "stat_id").groupBy("has_report", "report_status", "practice_status").agg(
        F.count("*").alias("games"), F.countDistinct("player_id").alias("players"),
        F.avg(naming.POINTS).alias("mean_points"),
        F.avg(F.col(naming.POINTS) - F.col("ppr_points_rolling_3")).alias("mean_change"))
