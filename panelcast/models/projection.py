"""Weekly projections: score every player's latest complete row before a target week.

A player's row is the last regular-season row strictly before the target (season, week),
picked before any completeness check, so an incomplete latest row drops the player
rather than falling back to an older row. Latest-row picking is a top-1 per player,
which Spark runs as a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.models.frame import complete_cases

TARGET_SEASON = 2024
TARGET_WEEK = 6
TOP_K = 25
DISPLAY_COLUMNS = ("player_id", "player_display_name", "player_name", "team", "season", "week")


def rows_before_cutoff(df: DataFrame, season: int = TARGET_SEASON, week: int = TARGET_WEEK,
                       season_type: str | None = "REG") -> DataFrame:
    """Rows strictly before (season, week); regular season only when the column exists."""
    cond = (F.col("season") < season) | ((F.col("season") == season) & (F.col("week") < week))
    if season_type is not None and "season_type" in df.columns:
        cond = cond & (F.col("season_type") == season_type)
    return df.filter(cond)


def latest_rows(df: DataFrame, entity: str = "player_id",
                order: Sequence[str] = ("season", "week", "stat_id")) -> DataFrame:
    """Each entity's last row by ``order`` (copies of that row, e.g. from a doubled join, stay)."""
    cols = [c for c in order if c in df.columns]
    w = Window.partitionBy(entity).orderBy(*[F.col(c).desc() for c in cols])
    return df.withColumn("_latest", F.rank().over(w)).filter(F.col("_latest") == 1).drop("_latest")


def projection_candidates(dataset: DataFrame, season: int = TARGET_SEASON,
                          week: int = TARGET_WEEK) -> DataFrame:
    """Complete copies of each player's latest pre-cutoff row."""
    latest = latest_rows(rows_before_cutoff(dataset, season, week))
    return complete_cases(latest)


def weekly_projections(dataset: DataFrame, prediction: Column, season: int = TARGET_SEASON,
                       week: int = TARGET_WEEK, k: int = TOP_K,
                       name: str = "pred_next_week_ppr_ridge") -> DataFrame:
    """The ``k`` players with the highest prediction; ties by player id.

    When a player's latest row has two complete copies, the higher prediction is kept.
    """
    scored = projection_candidates(dataset, season, week).withColumn(name, prediction)
    one = Window.partitionBy("player_id").orderBy(F.desc(name))
    scored = scored.withColumn("_best", F.row_number().over(one)).filter(F.col("_best") == 1)
    cols = [c for c in DISPLAY_COLUMNS if c in scored.columns]
    return scored.orderBy(F.desc(name), F.asc("player_id")).limit(k).select(*cols, name)

