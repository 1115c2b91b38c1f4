"""The labelled receiver panel: one lazy plan from raw stat lines to model columns.

Steps, in order (the order changes results):

1. current stat lines (highest revision per ``stat_id``) of the chosen seasons;
2. receiving columns renamed to ``rec``, ``rec_yds``, ``rec_td``;
3. pre-game context from the schedule (lines, roof, weather, home and dome flags);
4. positions from the player dimension when the stat lines carry none;
5. exact position filter, then return-only weeks dropped;
6. receiving-only PPR points; next-game label; unlabelled rows dropped;
7. minimum labelled games per player and season; lags, trailing means, momentum;
8. optional expected-opportunity columns; the model allow-list with ``stat_id`` first.

The season scope is applied when reading, before any window, so a build over 2025 alone
sees no 2024 history.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.functions import naming, scoring
from panelcast.operators import current, enrich, filters, history, sequence
from panelcast.sources import csv_sink, schema_check, snapshots, tables

log = logging.getLogger(__name__)

DEFAULT_SEASONS = (2021, 2022, 2023, 2024)
MODELLING_SEASONS = tuple(range(2015, 2025))
DEFAULT_MIN_GAMES = 4
# Players with more rows than this are windowed in range-partitioned blocks.
DEFAULT_HOT_ROWS = 250_000


@dataclass(frozen=True)
class Sources:
    """Source tables of one build; optional ones may be None."""

    stats: DataFrame
    schedules: DataFrame | None = None
    players: DataFrame | None = None
    opportunity: DataFrame | None = None


def normalize_receiving_columns(df: DataFrame) -> DataFrame:
    """Rename receptions/receiving_yards/receiving_tds to rec/rec_yds/rec_td.

    Each rename happens only when the short name is not already a column, so no
    duplicate names arise. Matching is exact and case-sensitive.
    """
    cols = set(df.columns)
    renames = {old: new for old, new in naming.RECEIVING_RENAMES if old in cols and new not in cols}
    return df.withColumnsRenamed(renames) if renames else df


def add_ppr_points(df: DataFrame) -> DataFrame:
    """Add ``ppr_points`` when rec, rec_yds and rec_td all exist; otherwise unchanged."""
    if all(c in df.columns for c in ("rec", "rec_yds", "rec_td")):
        return df.withColumn(naming.POINTS, scoring.ppr_points())
    return df


def select_model_columns(df: DataFrame, extra: Sequence[str] = (), leading: Sequence[str] = ("stat_id",)
                         ) -> DataFrame:
    """``leading`` ids, the present allow-list names in order, new extras, then the label."""
    cols = set(df.columns)
    keep = [c for c in leading if c in cols]
    keep += [c for c in naming.MODEL_COLUMNS if c in cols and c not in keep]
    keep += [c for c in extra if c in cols and c not in keep]
    if naming.LABEL in cols:
        keep.append(naming.LABEL)
    return df.select(*keep)


def panel_inputs(df: DataFrame, *others: str) -> DataFrame:
    """Only the columns that a panel is made of, and ``others``.

    Long players' rows are written on the way, so columns that nobody reads would cost disk and memory.
    """
    wanted = {"stat_id", *naming.PLAYER_KEYS, *naming.MODEL_COLUMNS, *naming.LAG_MEASURES, *naming.ROLLING_MEASURES, *others}
    return df.select(*(c for c in df.columns if c in wanted))


def games_table(schedules: DataFrame | None) -> DataFrame | None:
    """Deduplicated game context, first stored row per game; None if unusable."""
    if schedules is None:
        return None
    if not schema_check.table_ok("schedules", schedules.columns):
        log.warning("schedules lack a game_id column; game context is disabled")
        return None
    try:
        ordered = tables.with_stored_order(schedules)
    except AnalysisException:
        ordered = schedules
    return enrich.schedule_dedupe(ordered)


def prepare_lines(sources: Sources, position: str | None = "WR") -> DataFrame:
    """Steps 1-6 up to PPR points: current, renamed, enriched, position-filtered rows.

    Which lines stay, and their points, follow from each line alone. Both are worked out before versions are
    compared, so that the comparison moves little of the lines that go.
    """
    schema_check.require_stat_columns(sources.stats)
    df = add_ppr_points(normalize_receiving_columns(sources.stats))
    own_position = "position" in df.columns
    wanted = filters.not_return_only(df)
    if own_position and position is not None:
        wanted = wanted & filters.at_position(position)
    if "stat_id" in df.columns and "revision" in df.columns:
        df = current.current_rows_where(df, wanted)
    else:
        df = df.filter(wanted)
    df = enrich.schedule_context(df, games_table(sources.schedules))
    key = naming.first_present(df.columns, naming.PLAYER_KEYS)
    if not own_position and sources.players is not None:
        if schema_check.table_ok("players", sources.players.columns):
            df = enrich.position_lookup(df, sources.players, key)
            return df if position is None else filters.position_filter(df, position)
        log.warning("players lack a usable id or position column; every position is kept")
    return df


def hot_players(stats: DataFrame, key: str, hot_rows: int | None) -> list:
    """Players with more than ``hot_rows`` raw stat lines (none when ``hot_rows`` is None)."""
    if hot_rows is None or key not in stats.columns:
        return []
    return sequence.find_hot_keys(stats, key, hot_rows)


def build_dataset(sources: Sources, position: str | None = "WR",
                  min_games: int | None = DEFAULT_MIN_GAMES, hot_rows: int | None = DEFAULT_HOT_ROWS,
                  blocks: int | None = None) -> tuple[DataFrame, list[str]]:
    """The labelled panel from source DataFrames; returns (dataset, opportunity picks)."""
    # A joined column gives way to a stat line's own of the same name.
    df = panel_inputs(prepare_lines(sources, position), *(sources.opportunity.columns if sources.opportunity is not None else ()))
    key = naming.first_present(df.columns, naming.PLAYER_KEYS)
    df = history.labelled_history(df, key, history.ORDER, min_games,
                                  hot_players(sources.stats, key, hot_rows), blocks)
    opportunity = sources.opportunity
    if opportunity is not None and not schema_check.table_ok("ff_opportunity", opportunity.columns):
        log.warning("ff_opportunity lacks player_id, season or week; opportunity columns are disabled")
        opportunity = None
    df, picks = enrich.opportunity_join(df, opportunity)
    return select_model_columns(df, picks), picks


def build_all_positions(sources: Sources, min_games: int | None = DEFAULT_MIN_GAMES,
                        hot_rows: int | None = DEFAULT_HOT_ROWS, blocks: int | None = None) -> DataFrame:
    """The panel of every non-null position in one plan, ``position`` first.

    Each position is its own build: windows and the gate partition by (position,
    player), so labels and history never cross positions. Positions are compared as
    stored ('WR', 'wr' and 'WR ' are separate builds).
    """
    df = prepare_lines(sources, position=None)
    if "position" not in df.columns:
        raise ValueError("stat lines need a position column to build every position")
    df = panel_inputs(df.filter(F.col("position").isNotNull()), "position")
    key = naming.first_present(df.columns, naming.PLAYER_KEYS)
    hot = []
    if hot_rows is not None and "position" in sources.stats.columns:
        hot = sequence.find_hot_keys(sources.stats, ("position", key), hot_rows)
    df = history.labelled_history(df, ("position", key), history.ORDER, min_games, hot, blocks)
    return select_model_columns(df, leading=("position", "stat_id"))


def load_sources(spark: SparkSession, source_dir: str, snapshot_dir: str,
                 seasons: Sequence[int], with_opportunity: bool = False,
                 with_players: bool = True) -> Sources:
    """Season-scoped snapshots of the sources a build reads; only the stat lines must exist."""
    seasons = list(seasons)
    optional = lambda name, scope: snapshots.if_present(name, spark, source_dir, snapshot_dir, scope)
    return Sources(
        stats=snapshots.load_player_stats(spark, source_dir, snapshot_dir, seasons),
        schedules=optional(tables.SCHEDULES, seasons),
        players=optional(tables.PLAYERS, None) if with_players else None,
        opportunity=optional(tables.FF_OPPORTUNITY, seasons) if with_opportunity else None,
    )


def training_dataset(spark: SparkSession, source_dir: str, snapshot_dir: str,
                     seasons: Sequence[int] = DEFAULT_SEASONS, position: str = "WR",
                     min_games: int | None = DEFAULT_MIN_GAMES, output_path: str | None = None,
                     with_opportunity: bool = False, hot_rows: int | None = DEFAULT_HOT_ROWS,
                     blocks: int | None = None) -> DataFrame:
    """Build the labelled panel from snapshots of ``source_dir``; optionally export CSV.

    A missing schedule, player or opportunity table only leaves out what it adds (a warning is logged).
    """
    sources = load_sources(spark, source_dir, snapshot_dir, seasons, with_opportunity)
    df, _ = build_dataset(sources, position, min_games, hot_rows, blocks)
    if output_path:
        csv_sink.write_csv(df, output_path)
    return df


def training_dataset_with_opportunity(spark: SparkSession, source_dir: str, snapshot_dir: str,
                                      seasons: Sequence[int] = MODELLING_SEASONS,
                                      hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """The modelling build: ten seasons, no gate, expected-opportunity columns joined."""
    return training_dataset(spark, source_dir, snapshot_dir, seasons, "WR", None,
                            with_opportunity=True, hot_rows=hot_rows)
