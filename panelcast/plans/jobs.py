"""Named jobs over a folder of source tables: ``job(spark, source_dir) -> DataFrame``.

Each job reads the source tables of ``source_dir`` (directly, or through pinned
snapshots where the build calls for them) and returns a lazy result. Jobs that write
(snapshots, CSV exports, maintained tables) keep their output under the session's
``spark.checkpoint.dir``, in a folder named after the source folder.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import naming, scoring
from panelcast.llm.storage import stored
from panelcast.models import frame, importance, metrics, projection
from panelcast.models.pipeline import ModellingRun
from panelcast.operators import context, current, enrich, filters, history
from panelcast.plans import audit, dataset, exports
from panelcast.session import HOT_ROWS_CONF, NETWORK_SHARDS_CONF, hot_rows, work_dir
from panelcast.sources import csv_sink, schema_check, snapshots, tables

log = logging.getLogger(__name__)

RECEIVER = "WR"
EXPLORATION_SEASONS = (2023, 2024)
PREDICTION_GRID_WIDTH = 2.0
SAMPLE_ROWS = 800
SEED = 0
# Version of the streaming table layout; a change starts new state.
STREAM_LAYOUT = "v2"


def source_tag(source_dir: str) -> str:
    """A readable, collision-safe folder name for a source folder."""
    clean = re.sub(r"[^A-Za-z0-9]+", "_", source_dir).strip("_")[-48:]
    return f"{clean}_{hashlib.sha1(source_dir.encode()).hexdigest()[:10]}"


def job_dir(spark: SparkSession, source_dir: str, kind: str) -> str:
    return f"{work_dir(spark)}/{kind}/{source_tag(source_dir)}"


def run_dir(spark: SparkSession, source_dir: str, kind: str) -> str:
    """A folder of this Spark application only: outputs of one run never replace another's."""
    return f"{job_dir(spark, source_dir, kind)}/{spark.sparkContext.applicationId}"


def new_output(spark: SparkSession, source_dir: str, name: str) -> str:
    """A path that no earlier call has used, for an output that later reads depend on."""
    return f"{run_dir(spark, source_dir, 'exports')}/{name}-{uuid.uuid4().hex[:12]}"


def snapshot_dir(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, source_dir, "snapshots")


# ---------------------------------------------------------------- stat lines

def _stats(spark, source_dir) -> DataFrame:
    return tables.read_table(spark, source_dir, tables.PLAYER_STATS)


def _current(spark, source_dir) -> DataFrame:
    return current.current_stat_lines(_stats(spark, source_dir))


def current_stat_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every stat line, written as a Parquet table and read back."""
    path = f"{run_dir(spark, source_dir, 'tables')}/current_stat_lines"
    _current(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_receiving_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stat lines with receiving columns under their short names."""
    return dataset.normalize_receiving_columns(_current(spark, source_dir))


def position_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stat lines of receivers ('WR', exact match)."""
    return filters.position_filter(_current(spark, source_dir), RECEIVER)


def drop_return_only_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current, renamed stat lines without return-only weeks (all positions)."""
    return filters.drop_return_only_rows(normalize_receiving_columns(spark, source_dir))


def wr_column_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiver stat lines on the fixed receiver column list, for inspection."""
    return exports.receiver_view(position_filter(spark, source_dir))


def exploration_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiver lines of 2023-2024 on the receiver column list; logs shape and first rows."""
    lines = tables.in_seasons(_current(spark, source_dir), EXPLORATION_SEASONS)
    view = exports.receiver_view(filters.position_filter(lines, RECEIVER))
    exports.log_shape(view, "receiver stat lines 2023-2024")
    return view


def ppr_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiving-only PPR points of every current stat line."""
    return _current(spark, source_dir).select(
        "stat_id", "receptions", "receiving_yards", "receiving_tds",
        scoring.ppr_points("receptions", "receiving_yards", "receiving_tds").alias("ppr_points"))


def _games(spark, source_dir) -> DataFrame:
    return dataset.games_table(tables.read_table(spark, source_dir, tables.SCHEDULES))


def schedule_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per game: the first stored row, narrowed to the context columns."""
    return _games(spark, source_dir)


def schedule_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current stat line with its game's context and home/dome flags."""
    out = enrich.schedule_context(_current(spark, source_dir), _games(spark, source_dir))
    return out.select("stat_id", "game_id", "team", "home_team", "away_team", "spread_line",
                      "total_line", "roof", "surface", "temp", "wind", "is_home", "is_dome")


def home_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each stat line's team was the home side."""
    return schedule_context(spark, source_dir).select("stat_id", "team", "home_team", "is_home")


def dome_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each stat line's game was played under a dome."""
    return schedule_context(spark, source_dir).select("stat_id", "roof", "is_dome")


def model_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed, enriched, scored stat lines reduced to the model allow-list."""
    lines = dataset.normalize_receiving_columns(_current(spark, source_dir))
    lines = dataset.add_ppr_points(enrich.schedule_context(lines, _games(spark, source_dir)))
    return dataset.select_model_columns(lines)


def distinct_player_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (player, position) pairs of the player dimension."""
    return enrich.distinct_player_positions(tables.read_table(spark, source_dir, tables.PLAYERS))


def stat_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of each season the dataset build would lose, misplace or leave without context.

    Every such line is written out with its findings.
    """
    lines = _current(spark, source_dir)
    found = audit.line_findings(lines, tables.read_table(spark, source_dir, tables.PLAYERS),
                                tables.read_table(spark, source_dir, tables.SCHEDULES), RECEIVER)
    return audit.finding_shares(_kept(found, source_dir, "stat_line_findings"), lines)


# ---------------------------------------------------------------- labels and history

def _receiver_lines(spark, source_dir) -> tuple[DataFrame, list]:
    """All-season receiver lines with points, and the players hot enough to split."""
    stats = _stats(spark, source_dir)
    lines = dataset.prepare_lines(dataset.Sources(stats), RECEIVER)
    return lines, dataset.hot_players(stats, "player_id", hot_rows(spark, dataset.DEFAULT_HOT_ROWS))


LABEL_INPUTS = ("stat_id", "player_id", "season", "week", naming.POINTS)
CONTEXT_INPUTS = (*LABEL_INPUTS, "game_id", "team", "opponent_team")


def next_game_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each receiver-week with the points of that player's next surviving game."""
    lines, hot = _receiver_lines(spark, source_dir)
    return history.add_next_game_label(lines.select(*LABEL_INPUTS), "player_id", history.ORDER, hot)


def labelled_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiver-weeks that have a next-game label."""
    return filters.labelled_rows(next_game_label(spark, source_dir))


def _featured(spark, source_dir, measures: Sequence[str]) -> DataFrame:
    """Labelled rows with the history features of ``measures``."""
    lines, hot = _receiver_lines(spark, source_dir)
    lines = lines.select(*dict.fromkeys([*LABEL_INPUTS, *measures]))
    return history.labelled_history(lines, "player_id", history.ORDER, None, hot)


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous-game values of the receiving measures for labelled rows."""
    cols = [f"{c}_prev_week" for c in naming.LAG_MEASURES]
    return _featured(spark, source_dir, naming.LAG_MEASURES).select("stat_id", *cols)


def rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 3- and 5-game means of the receiving measures for labelled rows."""
    cols = [c for c in naming.MODEL_COLUMNS if "_rolling_" in c]
    return _featured(spark, source_dir, naming.ROLLING_MEASURES).select("stat_id", *cols)


def momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last game's points against the trailing 3-game mean."""
    return _featured(spark, source_dir, [naming.POINTS]).select(
        "stat_id", "ppr_points_prev_week", "ppr_points_rolling_3", "ppr_points_minus_roll3")


def labelled_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receiver panel over all seasons without schedule context, gate or opportunity."""
    lines, hot = _receiver_lines(spark, source_dir)
    panel = history.labelled_history(dataset.panel_inputs(lines), "player_id", history.ORDER, None, hot)
    return dataset.select_model_columns(panel)


def min_games_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows of player-seasons with at least four labelled games."""
    lines, hot = _receiver_lines(spark, source_dir)
    gated = history.labelled_gated(lines.select(*LABEL_INPUTS), "player_id", history.ORDER, dataset.DEFAULT_MIN_GAMES, hot)
    return gated.select("stat_id", "player_id", "season", "week")


def games_per_player_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled games per player and season, groups of at least four."""
    return history.games_per_player_season(labelled_rows(spark, source_dir), "player_id",
                                           dataset.DEFAULT_MIN_GAMES)


# ---------------------------------------------------------------- context of a game

def opponent_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each receiver game's opponent recently allowed to receivers."""
    return context.opponent_context(_receiver_lines(spark, source_dir)[0])


def team_offense_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recent passing and rushing volume of each receiver's team."""
    return context.team_offense_context(_receiver_lines(spark, source_dir)[0], _current(spark, source_dir))


def _game_times(spark, source_dir) -> DataFrame:
    schedules = tables.with_stored_order(tables.read_table(spark, source_dir, tables.SCHEDULES))
    return enrich.schedule_dedupe(schedules, columns=("game_id", "gameday", "gametime"))


def player_facts_at_kickoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current stat line with what was known about its player when the game began."""
    return context.player_facts_at_kickoff(_current(spark, source_dir), _game_times(spark, source_dir),
                                           tables.read_table(spark, source_dir, tables.PLAYERS))


def injury_report_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The injury and practice status of each receiver game as known before kickoff."""
    return context.injury_report_features(_receiver_lines(spark, source_dir)[0], _game_times(spark, source_dir),
                                          tables.read_table(spark, source_dir, tables.INJURIES))


def injury_status_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How receivers score under each injury status, against their own recent games."""
    return context.injury_status_effect(labelled_panel(spark, source_dir), injury_report_features(spark, source_dir))


# ---------------------------------------------------------------- opportunity

PICK_SCHEMA = T.StructType([T.StructField("ordinal", T.IntegerType(), False),
                            T.StructField("column_name", T.StringType(), False)])


def opportunity_picks(spark: SparkSession, opportunity: DataFrame) -> DataFrame:
    picks = enrich.pick_opportunity_columns(opportunity)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(picks)], PICK_SCHEMA)


def opportunity_column_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    """The expected-opportunity columns the build joins, in order."""
    return opportunity_picks(spark, tables.read_table(spark, source_dir, tables.FF_OPPORTUNITY))


def opportunity_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stat lines with the picked opportunity columns (left join)."""
    ff = tables.read_table(spark, source_dir, tables.FF_OPPORTUNITY)
    joined, picks = enrich.opportunity_join(_current(spark, source_dir), ff)
    return joined.select("stat_id", "player_id", "season", "week", *picks)


# ---------------------------------------------------------------- dataset builds

def training_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled receiver panel for 2021-2024 with the default gate."""
    return dataset.training_dataset(spark, source_dir, snapshot_dir(spark, source_dir),
                                    hot_rows=hot_rows(spark, dataset.DEFAULT_HOT_ROWS))


def training_dataset_with_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten-season modelling panel, no gate, opportunity joined."""
    return dataset.training_dataset_with_opportunity(spark, source_dir, snapshot_dir(spark, source_dir),
                                                     hot_rows=hot_rows(spark, dataset.DEFAULT_HOT_ROWS))


def training_dataset_of_present_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training dataset with every enrichment whose source exists, and a report of what is missing.

    The report, the rows of :func:`source_schema_check`, is written beside the job's other outputs.
    """
    source_schema_check(spark, source_dir).write.parquet(new_output(spark, source_dir, "source_report"))
    return dataset.training_dataset(spark, source_dir, snapshot_dir(spark, source_dir), with_opportunity=True,
                                    hot_rows=hot_rows(spark, dataset.DEFAULT_HOT_ROWS))


def train_eval_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training (2021-2024) and evaluation (2025) builds, each written as CSV."""
    return exports.train_eval_export(spark, source_dir, snapshot_dir(spark, source_dir),
                                     run_dir(spark, source_dir, "exports"))


def datasets_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled panel of every stored position, one output folder each."""
    return exports.datasets_by_position(spark, source_dir, snapshot_dir(spark, source_dir),
                                        f"{run_dir(spark, source_dir, 'exports')}/by_position")


def sorted_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each training row's 1-based position in export order."""
    return exports.panel_order(training_dataset(spark, source_dir)).select(
        "stat_id", "player_id", "season", "week", "panel_order")


def dataset_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows in export order with the dataset's shape."""
    return exports.dataset_preview(training_dataset(spark, source_dir))


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training dataset written as CSV and read back with its schema."""
    data = training_dataset(spark, source_dir)
    path = f"{run_dir(spark, source_dir, 'exports')}/training_dataset_csv"
    csv_sink.write_csv(data, path)
    return csv_sink.read_csv(spark, path, data.schema)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which column meets each source requirement; an absent table meets none."""
    sources = {name: tables.read_table(spark, source_dir, name)
               for name in (tables.PLAYER_STATS, tables.PLAYERS, tables.SCHEDULES, tables.FF_OPPORTUNITY)
               if tables.path_exists(spark, tables.table_path(source_dir, name))}
    return schema_check.check_sources(spark, sources)


# ---------------------------------------------------------------- snapshots

def snapshot_player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pinned stat lines of 2021-2024 (written on first use)."""
    return snapshots.load_player_stats(spark, source_dir, snapshot_dir(spark, source_dir),
                                       dataset.DEFAULT_SEASONS)


def snapshot_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pinned player dimension (written on first use)."""
    return snapshots.load_players(spark, source_dir, snapshot_dir(spark, source_dir))


def snapshot_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pinned schedule of 2021-2024 (written on first use)."""
    return snapshots.load_schedules(spark, source_dir, snapshot_dir(spark, source_dir),
                                    dataset.DEFAULT_SEASONS)


def snapshot_injuries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pinned injury reports of 2021-2024 (written on first use)."""
    return snapshots.load_injuries(spark, source_dir, snapshot_dir(spark, source_dir),
                                   dataset.DEFAULT_SEASONS)


def snapshot_ff_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pinned opportunity table of 2021-2024; no rows if the source is missing."""
    snap = snapshots.if_present(tables.FF_OPPORTUNITY, spark, source_dir, snapshot_dir(spark, source_dir),
                                dataset.DEFAULT_SEASONS)
    if snap is None:
        log.warning("ff_opportunity is missing under %s; returning no rows", source_dir)
        return spark.createDataFrame([], tables.FF_OPPORTUNITY_SCHEMA)
    return snap


# ---------------------------------------------------------------- modelling

_RUNS: dict[tuple, ModellingRun] = {}


def modelling_run(spark: SparkSession, source_dir: str) -> ModellingRun:
    """The modelling run of a source folder, kept until another folder or setting is asked for."""
    key = (spark.sparkContext.applicationId, source_dir, *(spark.conf.get(c, None) for c in (HOT_ROWS_CONF, NETWORK_SHARDS_CONF)))
    if key not in _RUNS:
        _RUNS.clear()
        _RUNS[key] = ModellingRun(training_dataset_with_opportunity(spark, source_dir))
    return _RUNS[key]


def feature_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling role and model-frame position of every dataset column."""
    return frame.feature_roles(spark, training_dataset_with_opportunity(spark, source_dir))


def complete_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dataset rows complete enough to train or score a model."""
    return frame.complete_cases(modelling_run(spark, source_dir).data).select(
        "stat_id", "player_id", "season", "week")


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete rows with their season-based split."""
    return modelling_run(spark, source_dir).frame.select("stat_id", "player_id", "season", "week", "split")


def model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers, features and label of complete rows."""
    run = modelling_run(spark, source_dir)
    return run.frame.select(*run.roles.frame_columns)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training means, population deviations and scales of the features."""
    run = modelling_run(spark, source_dir)
    return frame.standardize_stats(run.split("train"), run.roles.features)


def bounded_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded sample of at most 800 test rows."""
    run = modelling_run(spark, source_dir)
    test = run.split("test").select(*run.roles.frame_columns)
    return importance.bounded_sample(test, SAMPLE_ROWS, SEED).select(
        "stat_id", "player_id", "season", "week", naming.LABEL)


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error per split of the trailing 3-game mean used as a stand-in prediction."""
    return metrics.regression_metrics(modelling_run(spark, source_dir).frame, naming.LABEL,
                                      "ppr_points_rolling_3")


def prediction_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binned predicted-versus-actual counts of the stand-in prediction on test rows."""
    test = modelling_run(spark, source_dir).split("test")
    return metrics.prediction_grid(test, naming.LABEL, "ppr_points_rolling_3", PREDICTION_GRID_WIDTH)


def ridge_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised ridge coefficients for alpha 1.0."""
    from panelcast.models.ridge import fit_ridge
    run = modelling_run(spark, source_dir)
    return fit_ridge(run.split("train"), run.scaler, naming.LABEL, 1.0).coefficients(spark)


def ridge_alpha_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation RMSE of each alpha and the chosen one."""
    return modelling_run(spark, source_dir).grid.table(spark)


def ridge_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chosen ridge model's prediction for every split row."""
    return modelling_run(spark, source_dir).ridge_predictions()


def ridge_coefficient_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 features with the largest standardised ridge weights."""
    from panelcast.models.ridge import coefficient_ranking
    return coefficient_ranking(modelling_run(spark, source_dir).ridge, spark)


def ridge_training_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error per split of the chosen ridge model."""
    run = modelling_run(spark, source_dir)
    out = metrics.regression_metrics(run.ridge_predictions(), naming.LABEL, "prediction")
    return out.select("split", F.lit(run.ridge.alpha).alias("alpha"), "rows", "mae", "rmse", "r2")


def ridge_prediction_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binned predicted-versus-actual counts of the chosen ridge model on test rows."""
    preds = modelling_run(spark, source_dir).ridge_predictions().filter(F.col("split") == "test")
    return metrics.prediction_grid(preds, naming.LABEL, "prediction", PREDICTION_GRID_WIDTH)


def rows_before_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular-season dataset rows before 2024 week 6."""
    data = modelling_run(spark, source_dir).data
    return projection.rows_before_cutoff(data).select("stat_id", "player_id", "season", "week")


def latest_row_per_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's latest row before the cutoff."""
    data = modelling_run(spark, source_dir).data
    latest = projection.latest_rows(projection.rows_before_cutoff(data))
    return latest.select("stat_id", "player_id", "season", "week").distinct()


def projection_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players whose latest pre-cutoff row is complete enough to score."""
    data = modelling_run(spark, source_dir).data
    return projection.projection_candidates(data).select(
        "stat_id", "player_id", "season", "week").distinct()


def weekly_projections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 receivers with the highest ridge projection for 2024 week 6."""
    run = modelling_run(spark, source_dir)
    return projection.weekly_projections(run.data, run.ridge.prediction())


def mlp_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out R-squared in the course of the neural regressor's training."""
    from panelcast.models.mlp import history_table
    return history_table(modelling_run(spark, source_dir).network, spark)


def mlp_test_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-split error of the neural regressor."""
    run = modelling_run(spark, source_dir)
    scored = run.split("test").withColumn("prediction", run.network.prediction())
    return metrics.regression_metrics(scored, naming.LABEL, "prediction")


def permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 features whose permutation costs the network most R-squared."""
    run = modelling_run(spark, source_dir)
    sample = importance.bounded_sample(run.split("test").select(*run.roles.frame_columns),
                                       SAMPLE_ROWS, SEED)
    return importance.permutation_importance(run.network, sample, naming.LABEL, repeats=5, seed=SEED)


def _kept(df: DataFrame, source_dir: str, name: str) -> DataFrame:
    """``df`` written as an output of its own and read back."""
    path = new_output(df.sparkSession, source_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ridge_projection_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly projections of 2024 replayed for every week and scored; each one is written out."""
    from panelcast.models import studies
    run = modelling_run(spark, source_dir)
    stats = snapshots.load_player_stats(spark, source_dir, snapshot_dir(spark, source_dir), dataset.MODELLING_SEASONS)
    hot = dataset.hot_players(stats, "player_id", hot_rows(spark, dataset.DEFAULT_HOT_ROWS))
    games = studies.next_games(dataset.prepare_lines(dataset.Sources(stats), RECEIVER), hot)
    replayed = studies.replayed_projections(run.data, games, run.ridge.prediction(), projection.TARGET_SEASON)
    return studies.backtest(_kept(replayed, source_dir, "replayed_projections"))


def walk_forward_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts of 2024 refitted before every week on what was loaded by then, scored; each one is written out."""
    from panelcast.models import walk_forward
    season = projection.TARGET_SEASON
    schedules = tables.with_stored_order(tables.read_table(spark, source_dir, tables.SCHEDULES))
    games = enrich.schedule_dedupe(schedules, columns=("game_id", "season", "week", "gameday", "gametime"))
    panel = walk_forward.known_panel(_stats(spark, source_dir), walk_forward.cutoffs(games, season), season, RECEIVER,
                                     hot_rows(spark, dataset.DEFAULT_HOT_ROWS))
    found = walk_forward.forecasts(_kept(panel, source_dir, "known_panels"))
    scored = walk_forward.scored_forecasts(found, _receiver_lines(spark, source_dir)[0], season)
    return walk_forward.weekly_errors(_kept(scored, source_dir, "walk_forward_forecasts"))


def projection_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranges around the ridge forecasts, calibrated on validation rows, and their coverage of test rows."""
    from panelcast.models import studies
    scored = _kept(modelling_run(spark, source_dir).ridge_predictions(), source_dir, "ridge_predictions")
    offsets = studies.residual_offsets(scored.where("split = 'validation'"))
    ranged = studies.intervals(scored.where("split = 'test'"), offsets)
    return studies.coverage(_kept(ranged, source_dir, "projection_intervals"))


def quantile_projections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranges that depend on the features beside those of constant width; every test row's ranges are written out."""
    from panelcast.models import quantiles, studies
    run = modelling_run(spark, source_dir)
    wanted = sorted({percent / 100 for _, *bounds in studies.LEVELS for percent in bounds})
    model = quantiles.fit_quantiles(run.split("train"), run.scaler, wanted, run.label)
    ranged = quantiles.quantile_intervals(run.split("test"), model, studies.LEVELS)
    ranged = _kept(ranged.select("stat_id", "player_id", "season", "week", run.label, "level", "lower", "upper"),
                   source_dir, "quantile_projections")
    loss = dict(zip(model.quantiles, model.losses.tolist()))
    losses = spark.createDataFrame([(level, loss[low / 100], loss[high / 100]) for level, low, high in studies.LEVELS],
                                   "level double, lower_loss double, upper_loss double")
    constant = projection_intervals(spark, source_dir).select(
        "level", F.col("coverage").alias("constant_coverage"), (F.col("upper_offset") - F.col("lower_offset")).alias("constant_width"))
    return losses.join(quantiles.interval_summary(ranged, run.label), "level").join(constant, "level")


def context_feature_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether opponent, team and injury context improves the ridge forecast."""
    from panelcast.models import studies
    run = modelling_run(spark, source_dir)
    # Every context reads the receiver lines, some of them twice.
    lines = stored(_receiver_lines(spark, source_dir)[0].select(*CONTEXT_INPUTS))
    rows, added = run.frame, []
    for found in (context.opponent_context(lines), context.team_offense_context(lines, _current(spark, source_dir))):
        added.append([c for c in found.columns if "_rolling_" in c])
        rows = rows.join(found.select("stat_id", *added[-1]), "stat_id")
    statuses = ["report_status", "practice_status"]
    injuries = context.injury_report_features(lines, _game_times(spark, source_dir),
                                              tables.read_table(spark, source_dir, tables.INJURIES))
    rows = rows.join(injuries.select("stat_id", *statuses), "stat_id")
    return studies.context_study(spark, rows.checkpoint(), run.roles.features, *added, statuses)


def opponent_adjusted_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team's receivers and its defence against receivers, rated together before each week."""
    from panelcast.models import ratings
    return ratings.opponent_adjusted_ratings(_receiver_lines(spark, source_dir)[0])


def player_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each receiver scores from the season's level; levels and variances are written out."""
    from panelcast.models import ratings
    effects, levels = ratings.player_effects(_receiver_lines(spark, source_dir)[0])
    _kept(levels, source_dir, "season_levels")
    return effects


def games_until_missed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many more games each receiver is expected to play before missing one; the fitted terms are written out."""
    from panelcast.models import survival
    schedules = tables.with_stored_order(tables.read_table(spark, source_dir, tables.SCHEDULES))
    games = enrich.schedule_dedupe(schedules, columns=("game_id", "season", "week", "home_team", "away_team", "home_score"))
    spells = survival.appearance_spells(_receiver_lines(spark, source_dir)[0], _current(spark, source_dir), games)
    reports = injury_report_features(spark, source_dir).select("stat_id", "report_status")
    spells = _kept(spells.join(reports, "stat_id"), source_dir, "appearance_spells")
    model = survival.fit_weibull(spells)
    if model:
        _kept(model.table(spark), source_dir, "missed_game_terms")
    return survival.games_until_missed(spells, model)


def boosted_trees_training_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error per split of gradient-boosted trees; the fitted model is saved for later scoring."""
    from panelcast.models import studies
    run = modelling_run(spark, source_dir)
    rows = studies.feature_vectors(run.frame, run.roles.features).select("split", naming.LABEL, "features")
    model = studies.fit_boosted_trees(rows.where("split = 'train'"), rows.where("split = 'validation'"))
    model.save(new_output(spark, source_dir, "boosted_trees"))
    return metrics.regression_metrics(model.transform(rows), naming.LABEL, "prediction")


def _new_season(spark, source_dir) -> DataFrame:
    """The modelling build of the evaluation season, from that season's rows alone."""
    return dataset.training_dataset(spark, source_dir, snapshot_dir(spark, source_dir), exports.EVAL_SEASONS, RECEIVER,
                                    None, with_opportunity=True, hot_rows=hot_rows(spark, dataset.DEFAULT_HOT_ROWS))


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the features of the 2025 season have moved from those of the training seasons."""
    from panelcast.models import drift
    run = modelling_run(spark, source_dir)
    training = frame.time_split(run.data).where("split = 'train'")
    return drift.feature_drift(training, _new_season(spark, source_dir), run.roles.features)


def saved_network_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2025 season scored by the neural regressor as saved, from that season's rows alone."""
    from panelcast.models import mlp
    path = new_output(spark, source_dir, "network")
    mlp.save_network(modelling_run(spark, source_dir).network, spark, path)
    return frame.complete_cases(_new_season(spark, source_dir)).select(
        "stat_id", "player_id", "season", "week", naming.LABEL,
        mlp.load_network(spark, path).prediction().alias("prediction"))


def stat_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current stat-line table maintained by a streaming ingest of the feed."""
    from panelcast.streaming import ingest
    root = f"{job_dir(spark, source_dir, 'streams')}/{STREAM_LAYOUT}"
    return ingest.ingest_stat_lines(spark, tables.table_path(source_dir, tables.PLAYER_STATS),
                                    f"{root}/current_stat_lines", f"{root}/_checkpoint")

