"""What the dataset build would make of the stat lines, told before it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import scoring
from panelcast.operators.enrich import broadcast_if_bounded

WEEK = ("player_id", "season", "week")


def line_findings(lines: DataFrame, players: DataFrame, schedules: DataFrame, position: str = "WR") -> DataFrame:
    """The current stat lines that the build would lose, misplace or leave without context, with ``findings``.

    ``unknown_player``: not in the player dimension. ``unknown_game``: not on the schedule. ``wrong_team``: the
    game is, but without the line's team. ``repeated_week``: the player has another line in that week.
    ``no_position``: null. ``untidy_receiver``: equal to ``position`` but for white space around it or case.
    ``no_points``: a measure that the points need is null. ``catches_above_targets``: more catches than targets.

    Players are looked up once for each of their weeks, so an id with very many lines costs little.
    """
    known = players.select(F.col("gsis_id").alias("player_id")).distinct().withColumn("known", F.lit(True))
    weeks = (lines.groupBy(*WEEK).agg(F.count("*").alias("in_week")).join(known, "player_id", "left")
             .where("known is null or in_week > 1"))
    games = schedules.groupBy("game_id").agg(
        F.array_union(F.collect_set("home_team"), F.collect_set("away_team")).alias("teams"))
    tidy = F.upper(F.regexp_replace("position", r"^\s+|\s+$", ""))
    found = {
        "unknown_player": F.col("in_week").isNotNull() & F.col("known").isNull(),
        "unknown_game": F.col("teams").isNull(),
        "wrong_team": ~F.array_contains("teams", F.col("team")),
        "repeated_week": F.col("in_week") > 1,
        "no_position": F.col("position").isNull(),
        "untidy_receiver": (F.col("position") != position) & (tidy == position),
        "no_points": scoring.ppr_points("receptions", "receiving_yards", "receiving_tds").isNull(),
        "catches_above_targets": F.col("receptions") > F.col("targets"),
    }
    names = F.array_compact(F.array(*(F.when(holds, name) for name, holds in found.items())))
    return (lines.join(weeks, list(WEEK), "left").join(broadcast_if_bounded(games), "game_id", "left")
            .select("stat_id", *WEEK, "game_id", "team", "position", names.alias("findings")).where(F.size("findings") > 0))


def finding_shares(found: DataFrame, lines: DataFrame) -> DataFrame:
    """How many lines of each season have each finding, and their share of the season's ``lines``."""
    totals = lines.groupBy("season").agg(F.count("*").alias("total"))
    return (found.select("season", F.explode("findings").alias("finding")).groupBy("season", "finding")
            .agg(F.count("*").alias("lines")).join(totals, "season")
            .select("season", "finding", "lines", (F.col("lines") / F.col("total")).alias("share")))
