"""Quantile regression against searches that need no model, on rows made up for the tests."""

import numpy as np
import pytest

from panelcast.models import frame, quantiles


def _loss(residual, q):
    return np.where(residual >= 0, q * residual, (q - 1) * residual).mean()


def test_reaches_the_least_loss(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 1))
    y = 3 + 2 * x[:, 0] + rng.exponential(2 + np.abs(x[:, 0]))
    rows = spark.createDataFrame([(float(a), 2 * float(a), float(b)) for (a,), b in zip(x, y)] * 2, "a double, twice double, y double")
    wanted = (0.1, 0.5, 0.9)
    model = quantiles.fit_quantiles(rows.repartition(40), frame.fit_standardizer(rows, ["a", "twice"]), wanted, "y")
    # Some best line goes through two of the points.
    pairs = [(i, j) for i in range(60) for j in range(i)]
    lines = [((y[i] - y[j]) / (x[i, 0] - x[j, 0]), i) for i, j in pairs]
    for q, loss, forecast in zip(wanted, model.losses, model.forecasts()):
        least = min(_loss(y - y[i] - slope * (x[:, 0] - x[i, 0]), q) for slope, i in lines)
        assert least <= loss * (1 + 1e-9) and loss <= 1.001 * least
        found = np.array([r[0] - r[1] for r in rows.select("y", forecast.alias("f")).collect()])
        assert _loss(found, q) == pytest.approx(loss)


def test_ranges_follow_the_features(spark):
    rng = np.random.default_rng(1)
    a = rng.uniform(0, 1, 4000)
    rows = spark.createDataFrame([(float(v), float(e)) for v, e in zip(a, rng.normal(0, 1 + 4 * a))], "a double, y double")
    model = quantiles.fit_quantiles(rows, frame.fit_standardizer(rows, ["a"]), (0.1, 0.9), "y")
    ranged = quantiles.quantile_intervals(rows, model, [(0.8, 10, 90)])
    summary = quantiles.interval_summary(ranged, "y").first()
    assert summary.test_rows == 4000 and summary.coverage == pytest.approx(0.8, abs=0.01)
    width = {low: quantiles.interval_summary(ranged.where(f"a between {low} and {low} + 0.1"), "y").first().mean_width for low in (0.0, 0.9)}
    assert width[0.9] > 3 * width[0.0]
