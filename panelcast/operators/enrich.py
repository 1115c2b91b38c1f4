"""Enrichment joins: game context, positions from the player dimension, opportunity.

Join strategy: the schedule is a fixed-size dimension (one row per game), so it is
broadcast after a row-count check; the player dimension and the opportunity table grow
with the data, so they use shuffle joins and AQE (which broadcasts them when they turn
out small at run time and splits skewed partitions such as the unresolved-player id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelcast.functions import naming, scoring

# Largest lookup side broadcast without further thought; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000

SCHEDULE_DEDUPE_ORDER = ("_file", "_row")


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Meant for dimension-sized inputs, where the count is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def schedule_dedupe(schedules: DataFrame, order: Sequence[str] | None = None,
                    columns: Sequence[str] = naming.SCHEDULE_CONTEXT_COLUMNS) -> DataFrame:
    """One row per game: the first in stored order, narrowed to ``columns``.

    ``order`` names the columns giving stored order; by default the file path and row
    index added by :func:`panelcast.sources.tables.with_stored_order`. Without them the
    remaining columns order the copies, which only matters when copies disagree.
    """
    keep = naming.present(schedules, columns)
    if order is None:
        order = [c for c in SCHEDULE_DEDUPE_ORDER if c in schedules.columns]
        if not order:
            order = [c for c in keep if c != "game_id"]
    w = Window.partitionBy("game_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (schedules.withColumn("_copy", F.row_number().over(w))
            .filter(F.col("_copy") == 1).select(*keep))


def schedule_context(stats: DataFrame, games: DataFrame | None,
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join deduplicated game context on ``game_id`` and add ``is_home``/``is_dome``.

    ``games`` is the output of :func:`schedule_dedupe`. Without ``game_id`` on either
    side, or without games, the stat lines come back unchanged.
    """
    if games is None or "game_id" not in stats.columns or "game_id" not in games.columns:
        return stats
    clash = [c for c in games.columns if c != "game_id" and c in stats.columns]
    games = games.drop(*clash)
    out = stats.join(broadcast_if_bounded(games, broadcast_max_rows), "game_id", "left")
    if "team" in out.columns and "home_team" in out.columns:
        out = out.withColumn("is_home", scoring.home_flag())
    if "roof" in out.columns:
        out = out.withColumn("is_dome", scoring.dome_flag())
    return out


def distinct_player_positions(players: DataFrame) -> DataFrame | None:
    """Distinct (player key, position) pairs of the player dimension, or None if unusable."""
    key = naming.first_present(players.columns, naming.PLAYER_KEYS)
    pos = naming.first_present(players.columns, naming.POSITION_KEYS)
    if key is None or pos is None:
        return None
    return players.select(key, pos).distinct()


def position_lookup(stats: DataFrame, players: DataFrame, stats_key: str) -> DataFrame:
    """Inner-join stat lines to every distinct (id, position) pair of their player.

    Players listed under two positions give two rows; unknown players drop. If the
    player dimension has no usable key or position column, the lines come back unchanged.
    """
    pairs = distinct_player_positions(players)
    if pairs is None:
        return stats
    key, pos = pairs.columns
    pairs = pairs.select(F.col(key).alias("_lookup_key"), F.col(pos).alias("position"))
    return (stats.join(pairs, stats[stats_key] == pairs["_lookup_key"], "inner")
            .drop("_lookup_key"))


def pick_opportunity_columns(opportunity: DataFrame,
                             keys: Sequence[str] = naming.OPPORTUNITY_KEYS,
                             keywords: Sequence[str] = naming.OPPORTUNITY_KEYWORDS,
                             limit: int = naming.OPPORTUNITY_PICKS) -> list[str]:
    """Numeric non-key columns whose lower-cased name contains a keyword, first ``limit``.

    When no name matches, the first ``limit`` numeric non-key columns. Schema order.
    """
    numeric = [f.name for f in opportunity.schema.fields
               if f.name not in keys and isinstance(f.dataType, NumericType)]
    preferred = [c for c in numeric if any(k in c.lower() for k in keywords)]
    return (preferred or numeric)[:limit]


def opportunity_join(stats: DataFrame, opportunity: DataFrame | None,
                     keys: Sequence[str] = naming.OPPORTUNITY_KEYS,
                     picks: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Left-join the picked opportunity columns on player, season and week.

    Returns the joined frame and the picked names. Duplicate right keys multiply rows.
    A picked name already on the left keeps the left value (the right copy gets
    ``_right``). Right keys are cast to the left key types. Without the source, a key
    or any numeric column, the stat lines come back unchanged with no picks.
    """
    if opportunity is None:
        return stats, []
    if not all(k in stats.columns and k in opportunity.columns for k in keys):
        return stats, []
    picks = list(picks) if picks is not None else pick_opportunity_columns(opportunity, keys)
    if not picks:
        return stats, []
    right = opportunity.select(
        *[F.col(k).cast(stats.schema[k].dataType).alias(k) for k in keys],
        *[F.col(p).alias(f"{p}_right" if p in stats.columns else p) for p in picks])
    return stats.join(right, list(keys), "left"), picks
