"""Ridge regression on standardised features from one pass of sufficient statistics.

The model minimises ``sum (y - b - w . z)^2 + alpha * |w|^2`` with ``z`` the features
standardised by training means and population deviations, and an unpenalised intercept.
Because ``z`` is centred, ``b`` is the label mean and the normal equations are
``(R + alpha / n * I) w = stddev_pop(y) * r_y``, where ``R`` is the features' correlation
matrix and ``r_y`` their correlations with the label. MLlib's ``Correlation`` computes
both in one distributed pass; every alpha of a grid is then a tiny local solve, so the
training rows are read once however many penalties are tried. Features without spread
get a zero weight. ``fit_ridge_mllib`` fits the same model with MLlib's normal-equation
``LinearRegression`` (one pass per alpha) and serves as a cross-check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.models.frame import Standardizer

ALPHAS = (0.1, 1.0, 10.0)


@dataclass(frozen=True)
class RidgeModel:
    alpha: float
    intercept: float
    weights: tuple[float, ...]  # on the standardised scale
    scaler: Standardizer

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def prediction(self) -> Column:
        """``b + sum_j w_j (x_j - mean_j) / scale_j`` as a JVM-side expression."""
        expr = F.lit(self.intercept)
        for z, w in zip(self.scaler.columns(), self.weights):
            expr = expr + F.lit(w) * z
        return expr

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept)] + list(zip(self.features, self.weights))
        return spark.createDataFrame(rows, "term string, coefficient double")


def label_stats(train: DataFrame, label: str) -> tuple[int, float, float]:
    """Row count, population deviation and mean of the label: one aggregation."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sy"),
                      F.avg(label).alias("my")).first()
    return int(stats["n"]), float(stats["sy"] or 0.0), float(stats["my"] or 0.0)


def fit_ridge_path(train: DataFrame, scaler: Standardizer, label: str,
                   alphas: Sequence[float]) -> tuple[RidgeModel, ...]:
    """One ridge model per alpha from a single pass over ``train``."""
    if any(a <= 0 for a in alphas):
        raise ValueError("alpha must be > 0 (the features include exact linear combinations)")
    n, sy, my = label_stats(train, label)
    if n == 0:
        raise ValueError("no training rows")
    k = len(scaler.features)
    spread = [i for i in range(k) if scaler.std_pop[i] > 0]
    if sy == 0.0 or not spread:
        return tuple(RidgeModel(a, my, tuple(0.0 for _ in range(k)), scaler) for a in alphas)
    cols = [F.col(scaler.features[i]).cast("double") for i in spread] + [F.col(label).cast("double")]
    vectors = VectorAssembler(inputCols=[f"_c{j}" for j in range(len(cols))], outputCol="_v").transform(
        train.select(*[c.alias(f"_c{j}") for j, c in enumerate(cols)]))
    corr = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    m = len(spread)
    r_xx, r_xy = corr[:m, :m], corr[:m, m]
    models = []
    for a in alphas:
        w_spread = np.linalg.solve(r_xx + (a / n) * np.eye(m), sy * r_xy)
        w = np.zeros(k)
        w[spread] = w_spread
        models.append(RidgeModel(a, my, tuple(float(v) for v in w), scaler))
    return tuple(models)


def fit_ridge(train: DataFrame, scaler: Standardizer, label: str, alpha: float) -> RidgeModel:
    """Fit one ridge model on ``train`` (a checkpointed or persisted frame)."""
    return fit_ridge_path(train, scaler, label, [alpha])[0]


def fit_ridge_mllib(train: DataFrame, scaler: Standardizer, label: str, alpha: float,
                    stats: tuple[int, float, float] | None = None) -> RidgeModel:
    """The same model with MLlib's normal-equation solver (``regParam = alpha * sy / n``)."""
    if alpha <= 0:
        raise ValueError("alpha must be > 0 (the features include exact linear combinations)")
    features = list(scaler.features)
    n, sy, my = stats or label_stats(train, label)
    if n == 0:
        raise ValueError("no training rows")
    if sy == 0.0:
        return RidgeModel(alpha, my, tuple(0.0 for _ in features), scaler)
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(
        train.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double")))
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="_pred",
                          solver="normal", elasticNetParam=0.0, standardization=True,
                          fitIntercept=True, regParam=alpha * sy / n)
    fitted = lr.fit(vectors)
    raw = fitted.coefficients.toArray()
    weights = tuple(0.0 if sd == 0 else float(c) * sd for c, sd in zip(raw, scaler.std_pop))
    intercept = float(fitted.intercept) + sum(float(c) * m for c, m in zip(raw, scaler.means))
    return RidgeModel(alpha, intercept, weights, scaler)


def validation_rmse(model: RidgeModel, validation: DataFrame, label: str) -> float:
    err = F.col(label) - model.prediction()
    value = validation.agg(F.sqrt(F.avg(err * err)).alias("rmse")).first()["rmse"]
    return float("nan") if value is None else float(value)


@dataclass(frozen=True)
class GridResult:
    models: tuple[RidgeModel, ...]
    rmse: tuple[float, ...]
    best: int

    @property
    def best_model(self) -> RidgeModel:
        return self.models[self.best]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(m.alpha, r, i == self.best) for i, (m, r) in enumerate(zip(self.models, self.rmse))]
        return spark.createDataFrame(rows, T.StructType([
            T.StructField("alpha", T.DoubleType(), False),
            T.StructField("validation_rmse", T.DoubleType(), True),
            T.StructField("is_best", T.BooleanType(), False)]))


def alpha_grid(train: DataFrame, validation: DataFrame, scaler: Standardizer, label: str,
               alphas: Sequence[float] = ALPHAS) -> GridResult:
    """Fit one model per alpha on train; lowest validation RMSE wins, earliest on a tie.

    The winner is not refitted on train plus validation.
    """
    models = fit_ridge_path(train, scaler, label, alphas)
    errs = [F.sqrt(F.avg((F.col(label) - m.prediction()) ** 2)).alias(f"r{i}") for i, m in enumerate(models)]
    row = validation.agg(*errs).first()  # every model's validation RMSE in one pass
    rmse = tuple(float("nan") if row[f"r{i}"] is None else float(row[f"r{i}"]) for i in range(len(models)))
    best = 0
    for i, r in enumerate(rmse):
        if r < rmse[best]:
            best = i
    return GridResult(models, rmse, best)


def coefficient_ranking(model: RidgeModel, spark: SparkSession, k: int = 20) -> DataFrame:
    """The ``k`` features with the largest |standardised weight|; ties by name."""
    coefs = spark.createDataFrame(list(zip(model.features, [abs(w) for w in model.weights])),
                                  "feature string, abs_coefficient double")
    order = [F.desc("abs_coefficient"), F.asc("feature")]
    top = coefs.orderBy(*order).limit(k)
    # At most k rows, so a single-partition window for the rank is fine.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "feature", "abs_coefficient")
