"""How many more games players appear in before they miss one, from durations that are partly cut off.

A season ends before most runs of games do. Such a run has lasted at least as long as was seen, which is
what the likelihood of a censored duration says. Weeks and report statuses are few, so the lines
reduce to a small table of counts, and the fit needs one pass over the data at any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.operators.enrich import broadcast_if_bounded

MOST_STEPS = 100


@dataclass(frozen=True)
class WeibullModel:
    """Weibull durations of a common ``shape``; the log of their scale is a sum of terms."""

    intercept: float
    per_game: float
    statuses: dict[str, float]
    shape: float

    def median(self, run: Column, status: Column) -> Column:
        """The median duration after ``run`` games in a row; a status without a term adds nothing."""
        added = F.lit(0.0)
        for name, term in self.statuses.items():
            added = F.when(status == name, term).otherwise(added)
        return F.exp(self.intercept + self.per_game * run + added + math.log(math.log(2)) / self.shape)

    def table(self, spark: SparkSession) -> DataFrame:
        """``(term, report_status, value)``, one row for each fitted number."""
        fitted = [("intercept", None, self.intercept), ("run", None, self.per_game), ("shape", None, self.shape)]
        return spark.createDataFrame(fitted + [("report_status", *x) for x in self.statuses.items()],
                                     "term string, report_status string, value double")


def team_weeks(games: DataFrame) -> DataFrame:
    """``(team, season, weeks)``: the weeks in which each team has played, from deduplicated ``games``."""
    sides = F.explode(F.array("home_team", "away_team")).alias("team")
    return (games.where("home_score is not null").select(sides, "season", "week")
            .groupBy("team", "season").agg(F.collect_set("week").alias("weeks")))


def appearance_spells(receivers: DataFrame, lines: DataFrame, games: DataFrame,
                      unresolved: str = naming.UNRESOLVED_PLAYER) -> DataFrame:
    """``(stat_id, player_id, season, week, run, duration, missed)`` for each line of ``receivers``.

    ``run`` counts the team's latest games in a row with the player, ``duration`` its later games of the season
    up to the first without. Where there is none, ``missed`` is false and the duration is cut off. A player
    appears in a week if ``lines``, of all positions, has one. Unresolved players are left out. Teams without a
    played game on the schedule have durations and runs of 0.
    """
    of_players = F.col("player_id") != unresolved
    played = (lines.where(of_players).groupBy("player_id", "season").agg(F.collect_set("week").alias("played")))
    rows = (receivers.where(of_players).select("stat_id", "player_id", "season", "week", "team")
            .join(broadcast_if_bounded(team_weeks(games)), ["team", "season"], "left").join(played, ["player_id", "season"]))
    rows = rows.withColumn("weeks", F.coalesce("weeks", F.array().cast("array<int>")))
    absent = F.array_except("weeks", "played")
    next_miss = F.array_min(F.filter(absent, lambda w: w > F.col("week")))
    last_miss = F.array_max(F.filter(absent, lambda w: w <= F.col("week")))
    rows = rows.withColumns({"next_miss": next_miss, "last_miss": last_miss})
    until = F.filter("weeks", lambda w: (w > F.col("week")) & (F.col("next_miss").isNull() | (w <= F.col("next_miss"))))
    since = F.filter("weeks", lambda w: (w <= F.col("week")) & (F.col("last_miss").isNull() | (w > F.col("last_miss"))))
    return rows.select("stat_id", "player_id", "season", "week", F.size(since).cast("long").alias("run"),
                       F.size(until).cast("long").alias("duration"), F.col("next_miss").isNotNull().alias("missed"))


def fit_weibull(spells: DataFrame) -> WeibullModel | None:
    """The likeliest model of ``spells(run, report_status, duration, missed)`` with a duration above 0.

    A status has a term if it has a miss. Without any miss there is no likeliest model, hence none.
    """
    # At most one row for each status and pair of weeks of a season.
    counts = (spells.where("duration > 0").groupBy("run", "report_status", "duration", "missed")
              .agg(F.count("*").alias("n")).sort("run", "report_status", "duration", "missed").collect())
    if not any(r.missed for r in counts):
        return None
    statuses = sorted({r.report_status for r in counts if r.missed and r.report_status is not None})
    x = np.array([[1.0, r.run, *(r.report_status == s for s in statuses)] for r in counts])
    log_time, missed, n = np.array([(math.log(r.duration), r.missed, r.n) for r in counts]).T

    # Divided by the scale of the error, the terms have a concave likelihood: Newton's method finds its peak.
    inputs = np.column_stack([log_time, -x])
    n_missed = n @ missed

    def likelihood(at: np.ndarray) -> float:
        z = inputs @ at
        return n_missed * math.log(at[0]) + n @ (missed * z - np.exp(np.minimum(z, 500))) if at[0] > 0 else -math.inf

    at = np.zeros(inputs.shape[1])
    at[0], at[1] = 1.0, log_time.max()
    for _ in range(MOST_STEPS):
        hazard = np.exp(inputs @ at)
        slope = inputs.T @ (n * (missed - hazard))
        curve = (inputs * (n * hazard)[:, None]).T @ inputs
        slope[0] += n_missed / at[0]
        curve[0, 0] += n_missed / at[0] ** 2
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        now = likelihood(at)
        while likelihood(at + step) < now and np.abs(step).max() > 1e-12:
            step = step / 2
        at = at + step
        if np.abs(step).max() <= 1e-12 * max(1.0, np.abs(at).max()):
            break
    intercept, per_game, *terms = (at[1:] / at[0]).tolist()
    return WeibullModel(intercept, per_game, dict(zip(statuses, terms)), float(at[0]))


def games_until_missed(spells: DataFrame, model: WeibullModel | None) -> DataFrame:
    """For each player's last line of ``spells``: the median number of games until one is missed.

    Without a model the median is null.
    """
    last = spells.groupBy("player_id").agg(F.max(F.struct("season", "week", "stat_id", "run", "report_status")).alias("last"))
    median = model.median(F.col("run"), F.col("report_status")) if model else F.lit(None).cast("double")
    return last.select("player_id", "last.season", "last.week", "last.run", "last.report_status").withColumn("median_games", median)
