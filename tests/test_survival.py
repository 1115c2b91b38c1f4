"""Durations until a missed game, on lines and schedules made up for the tests."""

import math
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from panelcast.models import survival
from tests.conftest import rows

SPELLS = "stat_id long, player_id string, season int, week int, run long, report_status string, duration long, missed boolean"


def spells(n):
    """Made-up spells with a planted shape of 1.5; durations are cut off at random."""
    draw = random.Random(5)
    for i in range(n):
        run, status = draw.randint(1, 9), draw.choice([None, None, "Out", "Doubtful", "Never missed"])
        scale = math.exp(1.5 + 0.1 * run - {"Out": 1.0, "Doubtful": 0.5}.get(status, 0))
        lasts, cut = max(1, round(draw.weibullvariate(scale, 1.5))), draw.randint(1, 16)
        yield i, f"p{i % 50}", 2023, 1 + i // 50, run, status, min(lasts, cut), lasts <= cut and status != "Never missed"


def test_the_fit_equals_a_general_solver(spark):
    data = spark.createDataFrame(list(spells(4000)), SPELLS)
    model = survival.fit_weibull(data)
    assert sorted(model.statuses) == ["Doubtful", "Out"]
    inputs = data.selectExpr("run", "int(report_status <=> 'Doubtful') as doubtful", "int(report_status <=> 'Out') as out",
                             "double(duration) as label", "double(missed) as censor")
    inputs = VectorAssembler(inputCols=["run", "doubtful", "out"], outputCol="features").transform(inputs)
    general = AFTSurvivalRegression(maxIter=500, tol=1e-12).fit(inputs)
    assert [model.intercept, model.per_game, model.statuses["Doubtful"], model.statuses["Out"], 1 / model.shape] == pytest.approx(
        [general.intercept, *general.coefficients, general.scale], abs=1e-4)
    assert model.table(spark).count() == 5


def test_each_player_has_the_median_of_the_last_line(spark):
    data = list(spells(400))
    frame = spark.createDataFrame(data, SPELLS)
    model = survival.fit_weibull(frame)
    found = {r[0]: r[1:] for r in rows(survival.games_until_missed(frame, model))}
    last = {r[1]: r for r in sorted(data, key=lambda r: (r[2], r[3], r[0]))}
    assert set(found) == set(last)
    for player, (_, _, season, week, run, status, *_) in last.items():
        scale = math.exp(model.intercept + model.per_game * run + model.statuses.get(status, 0))
        assert found[player] == (season, week, run, status, pytest.approx(scale * math.log(2) ** (1 / model.shape)))


def test_without_a_miss_there_is_no_forecast(spark):
    data = spark.createDataFrame([(1, "p", 2023, 1, 1, None, 3, False), (2, "q", 2023, 1, 1, "Out", 0, False)], SPELLS)
    assert survival.fit_weibull(data) is None and survival.fit_weibull(data.limit(0)) is None
    assert [r.median_games for r in survival.games_until_missed(data, None).collect()] == [None, None]
