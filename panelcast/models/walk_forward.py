"""Forecasts refitted before every week of a season, on only what the feed had delivered by then.

All weeks are built in one plan. What the feed had delivered before the season looks the same from every week, so
those rows are built once and shared. The ridge regressions need sums of products only, so one pass over the panel
fits them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.llm.storage import stored
from panelcast.models import frame
from panelcast.models.studies import backtest
from panelcast.operators import context, history, sequence
from panelcast.plans import dataset

TARGET, WEEKS = "target_week", "target_weeks"
KNOWN, VERSION = "known", "version"


def cutoffs(games: DataFrame, season: int) -> DataFrame:
    """``(target_week, cutoff)``: the first kickoff of each week, from deduplicated ``games``."""
    return (games.where(F.col("season") == season).join(context.kickoffs(games), "game_id")
            .groupBy(F.col("week").alias(TARGET)).agg(F.min("kickoff").alias("cutoff")))


def known_versions(stats: DataFrame, weeks: Sequence[tuple[int, int]], season: int) -> DataFrame:
    """Each version of a stat line that was the newest one known before some week, with those weeks.

    ``weeks`` are pairs of a week and its cutoff in microseconds. Bit i of ``known`` stands for week i of them.
    """
    copies = Window.partitionBy("stat_id", "revision").orderBy(F.col("loaded_at").asc_nulls_last())
    versions = stats.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
    known = F.lit(0).cast("long")
    for i, (week, cutoff) in enumerate(weeks):
        earlier = (F.col("season") < season) | ((F.col("season") == season) & (F.col("week") < week))
        loaded = F.unix_micros("loaded_at") < F.lit(cutoff)
        known = known + F.when(earlier & loaded, F.lit(1 << i).cast("long")).otherwise(0)
    above = Window.partitionBy("stat_id").orderBy(F.col("revision").desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn(KNOWN, known).where(F.col(KNOWN) != 0)
    replaced = F.coalesce(F.bit_or(KNOWN).over(above), F.lit(0))
    versions = versions.withColumn("replaced", replaced)
    versions = versions.withColumn(KNOWN, F.col(KNOWN).bitwiseAND(F.bitwise_not("replaced"))).where(F.col(KNOWN) != 0)
    return versions.withColumnRenamed("revision", VERSION).drop("loaded_at", "replaced")


def known_panel(stats: DataFrame, cutoff: DataFrame, season: int, position: str, hot_rows: int | None) -> DataFrame:
    """The panel of each target week as it could be built at its cutoff; rows without a label are kept.

    ``target_weeks`` lists the weeks whose panels have the row. Most lines are known to all weeks, and so are
    the games around them: such a row is built once. Only lines near one that came or changed between the
    cutoffs are built for each week.
    """
    # A season has a few dozen weeks at most.
    weeks = [tuple(r) for r in cutoff.dropna().select(TARGET, F.unix_micros("cutoff")).sort(TARGET).collect()]
    if len(weeks) > 62:
        raise ValueError("A season of more than 62 weeks cannot be replayed.")
    lines = dataset.prepare_lines(dataset.Sources(known_versions(stats, weeks, season)), position)
    lines = dataset.panel_inputs(lines, KNOWN, VERSION)

    # A row's features and label come from five rows before it and one after it. Those that need to be built for each
    # week, and the rows that these look at, lie within six rows of a change.
    order, back = (*history.ORDER, VERSION), max(naming.ROLLING_WINDOWS)
    reach = back + 1
    changes = F.col(KNOWN) != (1 << len(weeks)) - 1
    within = lambda first, last: lambda w: F.max(changes).over(w.rowsBetween(first, last))
    label, features = history.label_spec("player_id", order), history.feature_spec(lines, "player_id", order)
    spec = sequence.SequenceSpec(
        ("player_id",), order, lookback=reach, lookahead=reach,
        backward=(*features.backward, ("changed_before", within(-back, 0)), ("changed_long_before", within(-reach, 0))),
        forward=(*label.forward, ("changes_next", within(0, 1)), ("changes_later", within(0, reach))))
    built = stored(sequence.sequence_columns(lines, spec, dataset.hot_players(stats, "player_id", hot_rows)))
    moving = F.col("changed_before") | F.col("changes_next")
    settled = history.add_momentum(built.where(~moving)).withColumn(WEEKS, F.array(*(F.lit(w) for w, _ in weeks)).cast("array<int>"))

    each = F.array_compact(F.array(*(F.when(F.col(KNOWN).bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.lit(w))
                                     for i, (w, _) in enumerate(weeks)))).cast("array<int>")
    near = built.where(F.col("changed_long_before") | F.col("changes_later")).select(
        *lines.columns, moving.alias("moving"), F.explode(each).alias(TARGET))
    entity = (TARGET, "player_id")
    hot = sequence.find_hot_keys(near, entity, hot_rows) if hot_rows else None
    near = history.add_next_game_label(near, entity, history.ORDER, hot)
    near = history.add_history_features(near, entity, history.ORDER, hot).where("moving").withColumn(WEEKS, F.array(TARGET))
    return (dataset.select_model_columns(settled, leading=(WEEKS, "stat_id"))
            .unionByName(dataset.select_model_columns(near, leading=(WEEKS, "stat_id"))))


def weekly_ridge(training: DataFrame, features: Sequence[str], alpha: float, label: str = naming.LABEL) -> DataFrame:
    """``(target_week, training_rows, intercept, weights)``: a ridge regression for each week of complete rows.

    The penalty applies to standardised features, as in :mod:`panelcast.models.ridge`; the weights returned
    are those of the features as they are.
    """
    size = len(features) + 2

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for weeks, rows in batch.groupby(WEEKS):
                x = np.column_stack([np.ones(len(rows)), rows.drop(columns=WEEKS).to_numpy(float)])
                sums[weeks] = sums.get(weeks, 0) + x.T @ x
        for weeks, total in sums.items():
            for week in weeks.split(","):
                yield pd.DataFrame({TARGET: int(week), "place": np.arange(size * size), "total": total.ravel()})

    columns = training.select(F.array_join(WEEKS, ",").alias(WEEKS), *(F.col(c).cast("double") for c in (*features, label)))
    sums = columns.mapInPandas(products, f"{TARGET} int, place int, total double")
    # One matrix for each week of a season reaches the driver.
    weeks: dict[int, np.ndarray] = {}
    for r in sums.groupBy(TARGET, "place").agg(F.sum("total").alias("total")).collect():
        weeks.setdefault(r[TARGET], np.zeros(size * size))[r.place] = r.total
    fitted = []
    for week, total in weeks.items():
        total = total.reshape(size, size)
        n, mean = total[0, 0], total[0, 1:] / total[0, 0]
        covariance = total[1:, 1:] / n - np.outer(mean, mean)
        variance = np.diag(covariance)
        # What rounding leaves of a constant feature is no spread.
        spread = np.flatnonzero(variance[:-1] > 1e-12 * (1 + mean[:-1] ** 2))
        deviation = np.sqrt(variance[spread])
        correlation = covariance[np.ix_(spread, spread)] / np.outer(deviation, deviation)
        weights = np.zeros(len(features))
        weights[spread] = np.linalg.solve(correlation + alpha / n * np.eye(len(spread)), covariance[spread, -1] / deviation) / deviation
        fitted.append((week, int(n), float(mean[-1] - weights @ mean[:-1]), weights.tolist()))
    return training.sparkSession.createDataFrame(fitted, f"{TARGET} int, training_rows bigint, intercept double, weights array<double>")


def forecasts(panel: DataFrame, alpha: float = 1.0, unresolved: str = naming.UNRESOLVED_PLAYER) -> DataFrame:
    """``(target_week, player_id, training_rows, prediction)`` from each player's last row in a stored ``panel``.

    Players whose last row lacks a feature have no forecast, nor have weeks without a complete labelled row.
    """
    features = frame.model_roles(panel).features
    models = weekly_ridge(frame.complete_rows(panel, [*features, naming.LABEL]), features, alpha)
    # Rows that weeks share are reduced to the last one before they are dealt out to the weeks.
    last = (panel.where(F.col("player_id") != unresolved).groupBy(WEEKS, "player_id")
            .agg(F.max(F.struct(*history.ORDER, *features)).alias("last"))
            .select(F.explode(WEEKS).alias(TARGET), "player_id", "last")
            .groupBy(TARGET, "player_id").agg(F.max("last").alias("last")).select(TARGET, "player_id", "last.*"))
    score = F.col("intercept")
    for i, name in enumerate(features):
        score = score + F.col("weights")[i] * F.col(name)
    return (frame.complete_rows(last, features).join(F.broadcast(models), TARGET)
            .select(TARGET, "player_id", "training_rows", score.alias("prediction")))


def scored_forecasts(found: DataFrame, receivers: DataFrame, season: int) -> DataFrame:
    """The forecasts beside the points of every line that the players then had in the target week."""
    actual = receivers.where((F.col("season") == season) & F.col(naming.POINTS).isNotNull())
    return found.withColumnRenamed(TARGET, "week").join(
        actual.select("season", "week", "player_id", "stat_id", F.col(naming.POINTS).alias(naming.LABEL)), ["week", "player_id"])


def weekly_errors(scored: DataFrame) -> DataFrame:
    """Error of :func:`scored_forecasts` by week, with the number of rows each forecast was fitted on."""
    rows = scored.groupBy("season", "week").agg(F.first("training_rows").alias("training_rows"))
    return rows.join(backtest(scored), ["season", "week"])
