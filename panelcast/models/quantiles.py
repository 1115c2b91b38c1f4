"""Linear quantile regression over distributed rows, and ranges made of two quantiles.

The forecast for quantile ``q`` minimises the mean of ``q * r`` where the residual ``r`` is positive and
``(q - 1) * r`` elsewhere. Each step replaces that loss by a parabola that touches it at every row's present
residual and lies above it elsewhere (Hunter and Lange, "Quantile regression via an MM algorithm", 2000), so
a step is a weighted least-squares fit and never raises the loss. One Spark job sums up the equations of
all quantiles at once; the driver solves them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.models.frame import Standardizer

# Residuals are kept this far from zero, as a share of the label's deviation.
SMOOTHING = 1e-3
# Steps go this much farther than the parabola's lowest point; up to twice as far, the loss cannot rise.
STEP = 1.8
# Steps end when none of the losses falls by more than this share.
TOLERANCE = 1e-5
MOST_STEPS = 300
# Sums meet in this many tasks before they reach the driver.
FAN_IN = 32


@dataclass(frozen=True)
class QuantileModel:
    """For each quantile an intercept and a weight for each standardised feature, and the loss reached."""

    quantiles: tuple[float, ...]
    scaler: Standardizer
    weights: np.ndarray
    losses: np.ndarray

    def forecasts(self) -> list[Column]:
        """One forecast for each quantile, in order."""
        # A sum over an array stays one short expression, however many features there are.
        features = F.array(*self.scaler.columns())
        product = lambda row: F.zip_with(features, F.array(*map(F.lit, row[1:])), lambda x, w: x * w)
        return [F.aggregate(product(row), F.lit(row[0]), lambda total, x: total + x) for row in self.weights.tolist()]


def equations(x: np.ndarray, y: np.ndarray, weights: np.ndarray, quantiles: Sequence[float], smallest: float) -> np.ndarray:
    """For each quantile one row: its loss, the left side of its equations and the right one."""
    found = []
    for q, w in zip(quantiles, weights):
        residual = y - x @ w
        pull = 1 / (np.abs(residual) + smallest)
        left, right = x.T @ (pull[:, None] * x), x.T @ (pull * y + 2 * q - 1)
        found.append(np.concatenate([[np.where(residual >= 0, q, q - 1) @ residual], left.ravel(), right]))
    return np.stack(found)


def fit_quantiles(train: DataFrame, scaler: Standardizer, quantiles: Sequence[float], label: str = naming.LABEL) -> QuantileModel:
    """Unpenalised linear forecasts of ``quantiles`` from the complete rows of ``train``; repeated rows count each."""
    width, k = len(scaler.features) + 1, len(quantiles)
    rows = train.select(*(c.alias(f"x{i}") for i, c in enumerate(scaler.columns())), F.col(label).cast("double").alias("y")).checkpoint()
    n, mean, spread = rows.agg(F.count("*"), F.avg("y"), F.stddev_pop("y")).first()
    if not n:
        raise ValueError("no training rows to fit quantiles to")
    smallest = SMOOTHING * (spread or 1.0)

    def sums(weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((k, 1 + width * width + width))
            for batch in batches:
                values = batch.to_numpy(float)
                x = np.column_stack([np.ones(len(values)), values[:, :-1]])
                total += equations(x, values[:, -1], weights, quantiles, smallest)
            yield pd.DataFrame({"sums": [total.tobytes()]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield pd.DataFrame({"sums": [sum(np.frombuffer(s) for batch in batches for s in batch["sums"])]}).map(
                lambda total: np.asarray(total, float).tobytes())

        found = rows.mapInPandas(run, "sums binary")
        if rows.rdd.getNumPartitions() > FAN_IN:
            found = found.repartition(FAN_IN).mapInPandas(add, "sums binary")
        return sum(np.frombuffer(r.sums) for r in found.collect() if r.sums).reshape(k, -1)

    weights = np.zeros((k, width))
    weights[:, 0] = mean
    best, losses = weights, np.full(k, np.inf)
    for _ in range(MOST_STEPS):
        total = sums(weights)
        reached = total[:, 0] / n
        fallen = losses - reached
        better = fallen > 0
        best, losses = np.where(better[:, None], weights, best), np.where(better, reached, losses)
        if (fallen <= TOLERANCE * np.abs(losses)).all():
            break
        # Features that follow from others leave the equations singular; the shortest solution serves.
        lowest = [np.linalg.lstsq(row[1:-width].reshape(width, width), row[-width:], rcond=1e-10)[0] for row in total]
        weights = weights + STEP * (np.stack(lowest) - weights)
    return QuantileModel(tuple(quantiles), scaler, best, losses)


def quantile_intervals(rows: DataFrame, model: QuantileModel, levels: Sequence[tuple[float, int, int]]) -> DataFrame:
    """Each row once per level ``(level, lower percent, upper percent)``, with the range between both forecasts."""
    forecast = dict(zip(model.quantiles, model.forecasts()))
    bounds = [(forecast[low / 100], forecast[high / 100]) for _, low, high in levels]
    each = F.array(*(F.struct(F.lit(level).alias("level"), F.least(*b).alias("lower"), F.greatest(*b).alias("upper"))
                     for (level, *_), b in zip(levels, bounds)))
    return rows.select("*", F.explode(each).alias("range")).select(*rows.columns, "range.*")


def interval_summary(ranged: DataFrame, label: str = naming.LABEL) -> DataFrame:
    """``(level, test_rows, coverage, mean_width)``: how often the real points lie in their range, and how wide it is."""
    inside = F.col(label).between(F.col("lower"), F.col("upper")).cast("double")
    return ranged.groupBy("level").agg(F.count("*").alias("test_rows"), F.avg(inside).alias("coverage"),
                                       F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
