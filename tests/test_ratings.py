"""Team ratings and player effects against dense matrices, on rows made up for the tests."""

import numpy as np
import pytest

from panelcast.models import ratings
from tests.conftest import rows

SCHEMA = "player_id string, season int, week int, team string, opponent_team string, ppr_points double"


def test_ratings_minimise_the_penalised_errors(spark):
    rng = np.random.default_rng(0)
    lines = [("p", s, w, t, o, float(rng.integers(0, 30))) for s in (2022, 2023) for w in range(1, 7)
             for t, o in (("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")) if rng.random() < 0.8 for _ in range(2)]
    lines += [("p", 2022, 3, "E", "A", None), ("p", 2022, 6, "F", "A", 4.0)]
    found = {tuple(r[:3]): r[3:] for r in rows(ratings.opponent_adjusted_ratings(spark.createDataFrame(lines, SCHEMA)))}
    wanted = set()
    for season, week in {(r[1], r[2]) for r in lines if r[5] is not None}:
        before = {}
        for _, s, w, *sides, points in lines:
            if s == season and w < week and points is not None:
                before[(w, *sides)] = before.get((w, *sides), 0) + points
        teams = sorted({t for _, *sides in before for t in sides})
        if not teams:
            continue
        a = np.array([[1.0, *(t == x for x in teams), *(o == x for x in teams)] for _, t, o in before])
        a = np.vstack([a, np.eye(a.shape[1])[1:]])
        best = np.linalg.lstsq(a, np.array([*before.values(), *[0.0] * 2 * len(teams)]), rcond=None)[0]
        for i, team in enumerate(teams):
            wanted.add((season, week, team))
            assert found[season, week, team] == pytest.approx((best[0], best[1 + i], best[1 + len(teams) + i]), abs=1e-8)
    assert set(found) == wanted


def _likelihood(y, x, same_player, player_variance, noise):
    covariance = player_variance * same_player + noise * np.eye(len(y))
    inverse = np.linalg.inv(covariance)
    information = x.T @ inverse @ x
    levels = np.linalg.solve(information, x.T @ inverse @ y)
    rest = y - x @ levels
    return -(np.linalg.slogdet(covariance)[1] + np.linalg.slogdet(information)[1] + rest @ inverse @ rest) / 2, levels


def test_effects_maximise_the_restricted_likelihood(spark):
    rng = np.random.default_rng(1)
    skill = rng.normal(0, 3, 12)
    lines = [(f"p{i}", s, w, "A", "B", float(10 + s - 2022 + skill[i] + rng.normal(0, 4))) for i in range(12)
             for s in (2022, 2023, 2024) for w in range(rng.integers(0, 4))]
    extra = [("PL-00000000000", 2022, 1, "A", "B", 99.0), ("p1", 2022, 9, "A", "B", None)]
    found, levels = ratings.player_effects(spark.createDataFrame(lines + extra, SCHEMA))
    season_levels = {r.season: r.level for r in levels.collect()}
    variances = tuple(levels.first()[2:])
    y = np.array([r[5] for r in lines])
    x = np.array([[r[1] == s for s in sorted(season_levels)] for r in lines], float)
    same = np.array([[a[0] == b[0] for b in lines] for a in lines], float)
    best, wanted = _likelihood(y, x, same, *variances)
    assert [season_levels[s] for s in sorted(season_levels)] == pytest.approx(wanted.tolist())
    for a in (0.97, 1, 1.03):
        for b in (0.97, 1, 1.03):
            assert _likelihood(y, x, same, variances[0] * a, variances[1] * b)[0] <= best + 1e-9
    for r in found.collect():
        own = [p[5] - season_levels[p[1]] for p in lines if p[0] == r.player_id]
        share = len(own) * variances[0] / (len(own) * variances[0] + variances[1])
        assert (r.games, r.mean_above_level, r.effect) == pytest.approx((len(own), np.mean(own), np.mean(own) * share))


def test_planted_effects_are_recovered(spark):
    rng = np.random.default_rng(2)
    skill = rng.normal(0, 3, 300)
    lines = [(f"p{i}", s, w, "A", "B", float(10 + skill[i] + rng.normal(0, 4))) for i in range(300) for s in (2022, 2023) for w in range(4)]
    found, levels = ratings.player_effects(spark.createDataFrame(lines, SCHEMA))
    assert tuple(levels.first()[2:]) == pytest.approx((9, 16), rel=0.25)
    recovered = [(r.effect, skill[int(r.player_id[1:])]) for r in found.collect()]
    assert np.corrcoef(np.array(recovered).T)[0, 1] > 0.85


def test_no_and_few_rows(spark):
    for lines in ([], [("p", 2022, 1, "A", "B", 5.0)]):
        found, levels = ratings.player_effects(spark.createDataFrame(lines, SCHEMA))
        assert [r.effect for r in found.collect()] == [0.0] * len(lines) and levels.count() == len(lines)
        assert ratings.opponent_adjusted_ratings(spark.createDataFrame(lines, SCHEMA)).count() == 0
