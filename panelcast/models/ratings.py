"""Ratings that allow for circumstances: teams for their opponents, players for how few games they have."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import naming

RATINGS = "season int, week int, team string, level double, offence_rating double, defence_rating double"
LEVELS = "season int, level double, player_variance double, noise_variance double"


def solve_ratings(games: pd.DataFrame) -> tuple[float, dict[str, float], dict[str, float]]:
    """The level, offence and defence ratings of ``games(team, opponent_team, points)``.

    They minimise the squared errors of level + offence + defence plus all squared ratings.
    """
    teams = sorted({*games["team"], *games["opponent_team"]})
    place = {team: i for i, team in enumerate(teams)}
    rows, k = np.arange(len(games)), len(teams)
    x = np.zeros((len(games), 1 + 2 * k))
    x[:, 0] = 1
    x[rows, 1 + games["team"].map(place)] = 1
    x[rows, 1 + k + games["opponent_team"].map(place)] = 1
    penalty = np.diag([0.0] + [1.0] * 2 * k)
    found = np.linalg.solve(x.T @ x + penalty, x.T @ games["points"].to_numpy(float))
    return float(found[0]), dict(zip(teams, found[1:1 + k].tolist())), dict(zip(teams, found[1 + k:].tolist()))


def opponent_adjusted_ratings(receivers: DataFrame) -> DataFrame:
    """Ratings of every team's receivers and of its defence against receivers, before each week of a season.

    Spark adds up the stat lines to one row per game and side. What is left of a season is as long as its
    schedule, so each season is solved in one task. Teams are rated once they have a game in the season.
    """
    games = (receivers.where(F.col(naming.POINTS).isNotNull()).groupBy("season", "week", "team", "opponent_team")
             .agg(F.sum(naming.POINTS).alias("points")))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        found = []
        for week in sorted(season["week"].unique())[1:]:
            level, offence, defence = solve_ratings(season[season["week"] < week])
            found += [(season["season"].iloc[0], week, team, level, offence[team], defence[team]) for team in offence]
        return pd.DataFrame(found, columns=[c.split()[0] for c in RATINGS.split(", ")])

    return games.groupBy("season").applyInPandas(rate, RATINGS)


def restricted_likelihood(ratio: float, sums: dict) -> tuple[float, np.ndarray, float]:
    """The log likelihood (REML), season levels and noise variance if player effects vary ``ratio`` times as much as noise.

    Only sums over players with equally many games enter, as they all are drawn to the mean alike.
    """
    share = ratio / (1 + sums["games"] * ratio)
    left = np.diag(sums["season_games"]) - np.tensordot(share, sums["crossed"], 1)
    right = sums["season_points"] - share @ sums["weighted_points"]
    levels = np.linalg.solve(left, right)
    free = sums["season_games"].sum() - len(levels)
    rest = max(sums["squares"] - share @ sums["squared_totals"] - right @ levels, 1e-12 * max(sums["squares"], 1e-300))
    noise = rest / free
    likelihood = -(free * math.log(noise) + sums["players"] @ np.log1p(sums["games"] * ratio) + np.linalg.slogdet(left)[1]) / 2
    return likelihood, levels, noise


def player_effects(receivers: DataFrame, unresolved: str = naming.UNRESOLVED_PLAYER) -> tuple[DataFrame, DataFrame]:
    """Each player's effect on their points, and ``LEVELS``: the season levels and both variances.

    Points are the season's level, the player's effect and noise. One aggregation gives all sums that the
    likelihood needs: their number follows the seasons and the numbers of games, not the players. Where there
    is no more than one row per season, effects cannot be told from noise and are 0.
    """
    spark = receivers.sparkSession
    lines = receivers.where((F.col("player_id") != unresolved) & F.col(naming.POINTS).isNotNull())
    points = F.col(naming.POINTS)
    by_season = lines.groupBy("player_id", "season").agg(
        F.count("*").alias("n"), F.sum(points).alias("points"), F.sum(points * points).alias("squares"))
    players = by_season.groupBy("player_id").agg(
        F.sum("n").alias("games"), F.sum("points").alias("points"), F.sum("squares").alias("squares"),
        F.collect_list(F.struct("season", "n", F.col("points").alias("own"))).alias("seasons")).checkpoint()

    each = players.select("games", "points", "seasons", F.explode("seasons").alias("a"))
    pairs = (each.select("games", "points", "a", F.explode("seasons").alias("b")).groupBy("games", "a.season", F.col("b.season").alias("other"))
             .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("crossed"),
                  F.sum(F.col("a.n") * F.col("points")).alias("weighted"),
                  F.sum("a.n").alias("n"), F.sum("a.own").alias("own")).collect())
    totals = players.groupBy("games").agg(F.count("*"), F.sum(F.col("points") * F.col("points")), F.sum("squares")).orderBy("games").collect()
    seasons, games = sorted({r.season for r in pairs}), [r.games for r in totals]
    at, of = {s: i for i, s in enumerate(seasons)}, {n: i for i, n in enumerate(games)}
    sums = defaultdict(lambda: np.zeros(len(seasons)), crossed=np.zeros((len(games), len(seasons), len(seasons))),
                       weighted_points=np.zeros((len(games), len(seasons))), games=np.array(games, float),
                       players=np.array([r[1] for r in totals], float), squared_totals=np.array([r[2] for r in totals], float),
                       squares=float(sum(r[3] for r in totals)))
    for r in pairs:
        i, s = of[r.games], at[r.season]
        sums["crossed"][i, s, at[r.other]] = r.crossed
        if r.season == r.other:
            sums["weighted_points"][i, s] = r.weighted
            sums["season_games"][s] += r.n
            sums["season_points"][s] += r.own

    ratio, levels, noise = 0.0, np.zeros(len(seasons)), 0.0
    if seasons and sums["season_games"].sum() > len(seasons):
        ratio = best_ratio(lambda x: restricted_likelihood(x, sums)[0])
        _, levels, noise = restricted_likelihood(ratio, sums)
    elif seasons:
        levels = sums["season_points"] / sums["season_games"]
    table = spark.createDataFrame([(s, float(x), float(ratio * noise), float(noise)) for s, x in zip(seasons, levels)], LEVELS)
    level = F.create_map(*(F.lit(v) for pair in zip(seasons, levels.tolist()) for v in pair)).cast("map<int,double>")
    expected = F.aggregate("seasons", F.lit(0.0), lambda total, x: total + x["n"] * level[x["season"]])
    above = (F.col("points") - expected) / F.col("games")
    drawn = F.col("games") * ratio / (1 + F.col("games") * ratio)
    return players.select("player_id", "games", (F.col("points") / F.col("games")).alias("mean_points"),
                          above.alias("mean_above_level"), (above * drawn).alias("effect")), table


def best_ratio(likelihood) -> float:
    """The ratio of variances, 0 or more, with the greatest likelihood: a coarse search, then golden sections."""
    coarse = np.linspace(-12, 8, 81)
    place = int(np.argmax([likelihood(math.exp(x)) for x in coarse]))
    low, high = coarse[max(place - 1, 0)], coarse[min(place + 1, 80)]
    golden = (math.sqrt(5) - 1) / 2
    while high - low > 1e-9:
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if likelihood(math.exp(a)) > likelihood(math.exp(b)) else (a, high)
    found = math.exp((low + high) / 2)
    return found if likelihood(found) > likelihood(0.0) else 0.0
