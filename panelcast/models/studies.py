"""Studies around the forecasts: replayed projections, calibrated ranges, added context, boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.models import frame, ridge
from panelcast.operators import history, sequence
from panelcast.plans.exports import panel_order

# Coverage level and the percentiles of the residuals that bound it.
LEVELS = ((0.5, 25, 75), (0.8, 10, 90), (0.9, 5, 95))
MOST_TREES = 20


def next_games(lines: DataFrame, hot_keys: Sequence[tuple] | None = None) -> DataFrame:
    """``(stat_id, next_season, next_week)``: when each player's following game was played."""
    lines = lines.select("player_id", *history.ORDER)
    following = [(f"next_{c}", lambda w, c=c: F.lead(c, 1).over(w)) for c in ("season", "week")]
    spec = sequence.SequenceSpec(("player_id",), history.ORDER, forward=tuple(following), lookahead=1)
    return sequence.sequence_columns(lines, spec, hot_keys).select("stat_id", "next_season", "next_week")


def replayed_projections(dataset: DataFrame, games: DataFrame, prediction: Column, season: int) -> DataFrame:
    """Every projection of ``season`` that a game of its target week can score, for all players.

    The projection for a week uses the player's latest regular-season row before it. It is scored by
    the game behind that row's label, so it is the row whose next game was played in the target
    week: one pass finds them for all weeks.
    """
    rows = frame.complete_cases(dataset.where("season_type = 'REG'")).join(games.where(F.col("next_season") == season), "stat_id")
    earlier = (F.col("season") < F.col("next_season")) | (F.col("week") < F.col("next_week"))
    return rows.where(earlier).select(
        F.col("next_season").alias("season"), F.col("next_week").alias("week"), "player_id", "stat_id",
        prediction.alias("prediction"), naming.LABEL)


def backtest(projections: DataFrame) -> DataFrame:
    """Error of replayed projections by week."""
    error = F.col("prediction") - F.col(naming.LABEL)
    return projections.groupBy("season", "week").agg(
        F.count("*").alias("projections"), F.avg("prediction").alias("mean_predicted"),
        F.avg(naming.LABEL).alias("mean_actual"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"))


def residual_offsets(validation: DataFrame, levels: Sequence[tuple[float, int, int]] = LEVELS
                     ) -> list[tuple[float, float, float]]:
    """``(level, lower, upper)``: exact percentiles of the residuals, without interpolation.

    Percentile p of n residuals is the one at place ceil(p * n / 100) of a distributed sort.
    """
    residuals = panel_order(validation.select((F.col(naming.LABEL) - F.col("prediction")).alias("residual")), ["residual"])
    n = validation.count()
    place = lambda percent: max(1, -(-percent * n // 100))
    wanted = {place(p) for _, *bounds in levels for p in bounds}
    at = {r["panel_order"]: r["residual"] for r in residuals.where(F.col("panel_order").isin(wanted)).collect()}
    return [(level, at.get(place(low)), at.get(place(high))) for level, low, high in levels]


def intervals(scored: DataFrame, offsets: Sequence[tuple[float, float, float]]) -> DataFrame:
    """Each row of ``scored`` once per level, with the bounds around its prediction."""
    each = F.explode(F.array(*(F.struct(*(F.lit(v).cast("double").alias(n) for v, n in
                                          zip(o, ("level", "lower_offset", "upper_offset")))) for o in offsets)))
    return scored.select("*", each.alias("range")).select(
        *scored.columns, "range.*", (F.col("prediction") + F.col("range.lower_offset")).alias("lower"),
        (F.col("prediction") + F.col("range.upper_offset")).alias("upper"))


def coverage(ranged: DataFrame) -> DataFrame:
    """How often the real points lie within the bounds of each level."""
    inside = F.col(naming.LABEL).between(F.col("lower"), F.col("upper")).cast("double")
    return ranged.groupBy("level", "lower_offset", "upper_offset").agg(
        F.count("*").alias("test_rows"), F.avg(inside).alias("coverage"))


def context_study(spark: SparkSession, rows: DataFrame, base: Sequence[str], opponent: Sequence[str],
                  team: Sequence[str], statuses: Sequence[str], label: str = naming.LABEL) -> DataFrame:
    """Validation and test error of ridge regressions with and without opponent, team and injury features.

    ``rows`` has a ``split`` column and is read many times, so pass a checkpointed table. Each value
    of the ``statuses`` columns in the training rows becomes one 0/1 feature.
    """
    rows = rows.dropna(subset=[*opponent, *team])
    of = lambda name: F.col("split") == name
    # Statuses are few and fixed by the league, so their distinct values are collected.
    values = [(c, r[0]) for c in statuses for r in rows.where(of("train") & F.col(c).isNotNull()).select(c).distinct().sort(c).collect()]
    flags = {f"status_{i}": F.coalesce((F.col(c) == v).cast("int"), F.lit(0)) for i, (c, v) in enumerate(values)}
    rows = rows.withColumns(flags) if flags else rows
    sets = {"base": [], "opponent": opponent, "team": team, "injury": list(flags), "all": [*opponent, *team, *flags]}
    found = []
    for name, added in sets.items():
        scaler = frame.fit_standardizer(rows.where(of("train")), [*base, *added])
        grid = ridge.alpha_grid(rows.where(of("train")), rows.where(of("validation")), scaler, label)
        error = F.col(label) - grid.best_model.prediction()
        test = rows.where(of("test")).agg(F.count("*"), F.sqrt(F.avg(error * error))).first()
        found.append((name, len(scaler.features), grid.best_model.alpha, test[0], grid.rmse[grid.best], test[1]))
    return spark.createDataFrame(found, "feature_set string, features int, alpha double, test_rows bigint, "
                                        "validation_rmse double, test_rmse double")


def feature_vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with the features as one vector column, as the trees take them."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)


def fit_boosted_trees(train: DataFrame, validation: DataFrame, label: str = naming.LABEL,
                      most_trees: int = MOST_TREES, seed: int = 0) -> GBTRegressionModel:
    """Boosted trees for rows of :func:`feature_vectors`, as many as predict ``validation`` best.

    The longest model gives the error after every tree. A second fit stops at the best number;
    both see the same training rows and seed, so their first trees are the same.
    """
    trees = GBTRegressor(labelCol=label, maxIter=most_trees, maxDepth=4, stepSize=0.2, subsamplingRate=1.0, seed=seed)
    longest = trees.fit(train)
    if validation.isEmpty():
        return longest
    errors = longest.evaluateEachIteration(validation, "squared")
    best = 1 + errors.index(min(errors))
    return longest if best == len(errors) else trees.copy({trees.maxIter: best}).fit(train)
