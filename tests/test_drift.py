"""Feature drift against a direct computation, on values made up for the tests."""

import math
import random

import pytest

from panelcast.models import drift


def shares(values, at):
    return sum(v <= at for v in values) / len(values)


def test_drift_equals_a_direct_computation(spark):
    draw = random.Random(3)
    value = lambda centre: draw.choice([None, math.nan, *[round(draw.gauss(centre, 1), 1)] * 8])
    sides = [[(value(0), value(0), 5, None) for _ in range(300)], [(value(0), value(2), 7, 1.0) for _ in range(200)]]
    schema = "same double, moved double, whole int, absent double"
    frames = [spark.createDataFrame(side, schema).repartition(3) for side in sides]
    names = ["same", "moved", "whole", "absent", "nowhere"]
    found = {r[0]: r[1:] for r in drift.feature_drift(*frames, names).collect()}
    assert set(found) == set(names)
    for i, name in enumerate(names[:3]):
        held = [[r[i] for r in side if r[i] is not None and not math.isnan(r[i])] for side in sides]
        distance = max(abs(shares(held[0], v) - shares(held[1], v)) for v in {*held[0], *held[1]})
        assert found[name] == pytest.approx((*(1 - len(h) / len(s) for h, s in zip(held, sides)),
                                             *(sum(h) / len(h) for h in held), distance))
    assert found["whole"][-1] == 1
    assert found["absent"] == (1, 0, None, 1, None) and found["nowhere"] == (1, 1, None, None, None)


def test_equal_and_rescaled_values(spark):
    one = spark.createDataFrame([(float(i * i % 17),) for i in range(60)], "x double")
    other = one.where("x > 3")
    apart = drift.feature_drift(one, other, ["x"]).first()
    scaled = drift.feature_drift(one.selectExpr("x * 8 as x"), other.selectExpr("x * 8 as x"), ["x"]).first()
    assert drift.feature_drift(one, one, ["x"]).first().distance == 0
    assert 0 < apart.distance < 1 and scaled.distance == pytest.approx(apart.distance)
    assert drift.feature_drift(one, one.limit(0), ["x"]).first()[1:] == (0, None, pytest.approx(apart.training_mean), None, None)
