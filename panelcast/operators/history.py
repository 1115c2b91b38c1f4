"""Next-game labels, the minimum-games gate and trailing history features.

Everything is ordered per player by ``(season, week, stat_id)``; ``stat_id`` breaks ties
within a week (common for the unresolved-player id). Windows partition by player only,
so history runs across seasons, missed weeks and rows removed by earlier filters: the
"previous game" is the previous surviving row.

On the plain path the label, the gate count (partitioned by player and season) and the
features share one hash shuffle on the player and one sort; Spark sees that a partitioning
by player also clusters by (player, season).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import naming, scoring
from panelcast.operators import sequence
from panelcast.operators.filters import labelled_rows

ORDER = ("season", "week", "stat_id")


def resolve_entity(df: DataFrame, candidates: Sequence[str] = naming.HISTORY_PLAYER_KEYS) -> str:
    key = naming.first_present(df.columns, candidates)
    if key is None:
        raise ValueError("No column tells the players apart: add player_id, gsis_id or player_name.")
    return key


def resolve_order(df: DataFrame, order: Sequence[str] = ORDER) -> tuple[str, ...]:
    cols = sequence.order_columns(df, order)
    if "season" not in cols or "week" not in cols:
        raise ValueError("Games cannot be put in order without the columns season and week.")
    return cols


def label_spec(entity, order: Sequence[str], points: str = naming.POINTS,
               label: str = naming.LABEL) -> sequence.SequenceSpec:
    """Label = points of the entity's next row."""
    return sequence.SequenceSpec(sequence.entity_columns(entity), tuple(order),
                                 forward=((label, lambda w: F.lead(points, 1).over(w)),),
                                 lookahead=1)


def lag_columns(df: DataFrame) -> list[sequence.WindowColumn]:
    return [(f"{c}_prev_week", (lambda c: lambda w: F.lag(c, 1).over(w))(c))
            for c in naming.present(df, naming.LAG_MEASURES)]


def rolling_columns(df: DataFrame, windows: Sequence[int] = naming.ROLLING_WINDOWS
                    ) -> list[sequence.WindowColumn]:
    """Mean of the non-null values among the up to k rows before the current row."""
    out = []
    for c in naming.present(df, naming.ROLLING_MEASURES):
        for k in windows:
            out.append((f"{c}_rolling_{k}",
                        (lambda c, k: lambda w: F.avg(c).over(w.rowsBetween(-k, -1)))(c, k)))
    return out


def feature_spec(df: DataFrame, entity, order: Sequence[str], lags: bool = True,
                 rolling: bool = True) -> sequence.SequenceSpec:
    cols = (lag_columns(df) if lags else []) + (rolling_columns(df) if rolling else [])
    lookback = max(naming.ROLLING_WINDOWS) if rolling else 1
    return sequence.SequenceSpec(sequence.entity_columns(entity), tuple(order),
                                 backward=tuple(cols), lookback=lookback)


def add_momentum(df: DataFrame) -> DataFrame:
    """``ppr_points_minus_roll3`` when both the lag and the 3-game mean exist."""
    if "ppr_points_prev_week" in df.columns and "ppr_points_rolling_3" in df.columns:
        return df.withColumn("ppr_points_minus_roll3", scoring.momentum())
    return df


def add_next_game_label(df: DataFrame, entity=None, order: Sequence[str] = ORDER,
                        hot_keys: Sequence | None = None, blocks: int | None = None) -> DataFrame:
    """Add ``next_week_ppr_points`` = ``ppr_points`` of the player's next row (null last)."""
    entity = entity or resolve_entity(df)
    order = resolve_order(df, order)
    if naming.POINTS not in df.columns:
        raise ValueError("There is no ppr_points column to take the next game's points from.")
    return sequence.sequence_columns(df, label_spec(entity, order), hot_keys, blocks)


def add_history_features(df: DataFrame, entity=None, order: Sequence[str] = ORDER,
                         hot_keys: Sequence | None = None, blocks: int | None = None,
                         lags: bool = True, rolling: bool = True) -> DataFrame:
    """Add previous-game lags, trailing 3/5-game means and momentum."""
    entity = entity or resolve_entity(df)
    order = resolve_order(df, order)
    spec = feature_spec(df, entity, order, lags, rolling)
    return add_momentum(sequence.sequence_columns(df, spec, hot_keys, blocks))


def gate_enabled(min_games: int | None) -> bool:
    return bool(min_games) and min_games > 0


def min_games_gate(df: DataFrame, entity, min_games: int | None,
                   season: str = "season") -> DataFrame:
    """Rows whose (player, season) group has at least ``min_games`` rows.

    Off for None or <= 0. Rows with a null player or season never pass (a join would
    drop them). Written as a window count so it shares the history shuffle.
    """
    if not gate_enabled(min_games):
        return df
    cols = sequence.entity_columns(entity)
    games = F.count(F.lit(1)).over(Window.partitionBy(*cols, season))
    keys_present = F.col(season).isNotNull()
    for c in cols:
        keys_present = keys_present & F.col(c).isNotNull()
    return (df.filter(keys_present)
            .withColumn("_games", games).filter(F.col("_games") >= min_games).drop("_games"))


def min_games_gate_aggregated(df: DataFrame, entity, min_games: int | None,
                              season: str = "season") -> DataFrame:
    """The gate as a grouped count and a broadcast semi-join (for hot players' rows).

    The count is combined map-side; the kept-group list is bounded by hot players times
    seasons, so it is broadcast.
    """
    if not gate_enabled(min_games):
        return df
    cols = [*sequence.entity_columns(entity), season]
    kept = df.groupBy(*cols).count().filter(F.col("count") >= min_games).select(*cols)
    return df.join(F.broadcast(kept), cols, "left_semi")


def games_per_player_season(df: DataFrame, entity, min_games: int | None,
                            season: str = "season") -> DataFrame:
    """Labelled games per (player, season), keeping groups with at least ``min_games``."""
    counts = df.groupBy(*sequence.entity_columns(entity), season).agg(F.count(F.lit(1)).alias("games"))
    if gate_enabled(min_games):
        counts = counts.filter(F.col("games") >= min_games)
    return counts


def _gated_chain(df: DataFrame, entity, order: Sequence[str], min_games: int | None,
                 blocks: int | None, hot: bool) -> DataFrame:
    """Labelled, gated rows; hot rows keep their block column for the feature stage."""
    spec = label_spec(entity, order)
    if hot:
        blocked = sequence.assign_blocks(df, spec, blocks)
        labelled = labelled_rows(sequence.block_window(blocked, spec))
        return min_games_gate_aggregated(labelled, entity, min_games)
    labelled = labelled_rows(sequence.apply_plain(df, spec))
    return min_games_gate(labelled, entity, min_games)


def _history_chain(df: DataFrame, entity, order: Sequence[str], min_games: int | None,
                   blocks: int | None, hot: bool) -> DataFrame:
    gated = _gated_chain(df, entity, order, min_games, blocks, hot)
    if hot:
        # The label stage's blocks are still contiguous after the filters: reuse them.
        spec = feature_spec(gated.drop(sequence.BLOCK), entity, order)
        return add_momentum(sequence.block_window(gated, spec).drop(sequence.BLOCK))
    return add_momentum(sequence.apply_plain(gated, feature_spec(gated, entity, order)))


def _split_chains(chain, df: DataFrame, entity, order: Sequence[str], min_games: int | None,
                  hot_keys: Sequence[tuple] | None, blocks: int | None) -> DataFrame:
    if not hot_keys:
        return chain(df, entity, order, min_games, None, hot=False)
    if blocks is None:
        blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cool, hot = sequence.split_by_keys(df, entity, hot_keys)
    return (chain(cool, entity, order, min_games, blocks, hot=False).drop(sequence.BLOCK)
            .unionByName(chain(hot, entity, order, min_games, blocks, hot=True).drop(sequence.BLOCK)))


def labelled_gated(df: DataFrame, entity=None, order: Sequence[str] = ORDER,
                   min_games: int | None = None, hot_keys: Sequence[tuple] | None = None,
                   blocks: int | None = None) -> DataFrame:
    """Label, drop unlabelled rows and apply the gate (no history features).

    The gate shares the label's shuffle for ordinary players; hot players use a
    map-side-combined count and a bounded broadcast instead of a (player, season) window.
    """
    entity = entity or resolve_entity(df)
    order = resolve_order(df, order)
    return _split_chains(_gated_chain, df, entity, order, min_games, hot_keys, blocks)


def labelled_history(df: DataFrame, entity=None, order: Sequence[str] = ORDER,
                     min_games: int | None = None, hot_keys: Sequence[tuple] | None = None,
                     blocks: int | None = None) -> DataFrame:
    """Label, drop unlabelled rows, gate, then lags, trailing means and momentum.

    The gate counts labelled rows, so a label can come from a season the gate removes
    while the features only see gated rows. Players in ``hot_keys`` are processed in
    range-partitioned blocks (see :mod:`panelcast.operators.sequence`).
    """
    entity = entity or resolve_entity(df)
    order = resolve_order(df, order)
    if naming.POINTS not in df.columns:
        raise ValueError("There is no ppr_points column to take the next game's points from.")
    return _split_chains(_history_chain, df, entity, order, min_games, hot_keys, blocks)
