"""Context of a game against plain Python loops over small random tables made up for the tests."""

import datetime
import random
from itertools import product

import pytest

from panelcast.operators import context
from tests.conftest import rows

SCHEMA = ("stat_id long, player_id string, season int, week int, game_id string, team string, opponent_team string, "
          "ppr_points double, targets int, carries int, receiving_yards int, rushing_yards int")


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    some = lambda values: rng.choice([None, *values])
    return [(i, rng.choice("PQR"), season, week, f"{season}_{week}", rng.choice("AB"), rng.choice("CD"),
             some([1.0, 4.0, 9.0]), some([2, 3]), some([1, 7]), some([30, 50]), some([-2, 8]))
            for i, (season, week, _) in enumerate(product((2022, 2023), range(1, 9), range(3))) if rng.random() < 0.7]


def _trailing(totals, team, when, k):
    """Mean of the last ``k`` totals of ``team`` before ``when``, from {(team, season, week): total}."""
    last = [v for (t, *at), v in sorted(totals.items()) if t == team and tuple(at) < when][-k:]
    return pytest.approx(sum(last) / len(last)) if last else None


def test_opponent_context(spark, lines):
    allowed = {}
    for r in lines:
        if r[7] is not None:
            allowed[r[6], r[2], r[3]] = allowed.get((r[6], r[2], r[3]), 0) + r[7]
    want = [(*r[:4], r[6], *(_trailing(allowed, r[6], r[2:4], k) for k in (3, 5))) for r in lines]
    got = context.opponent_context(spark.createDataFrame(lines, SCHEMA))
    assert rows(got) == want
    assert got.columns[-2:] == ["opponent_ppr_allowed_rolling_3", "opponent_ppr_allowed_rolling_5"]


def test_team_offense_context(spark, lines):
    totals = ({}, {}, {})
    for r in lines:
        for total, value in zip(totals, (r[8] or 0, r[9] or 0, (r[10] or 0) + (r[11] or 0))):
            total[r[5], r[2], r[3]] = total.get((r[5], r[2], r[3]), 0) + value
    receivers = lines[::2]
    want = [(*r[:4], r[5], *(_trailing(t, r[5], r[2:4], k) for t in totals for k in (3, 5))) for r in receivers]
    df = lambda data: spark.createDataFrame(data, SCHEMA)
    assert rows(context.team_offense_context(df(receivers), df(lines))) == want


def test_only_reports_known_before_kickoff_count(spark):
    at = lambda day, hour: datetime.datetime(2023, 9, day, hour)
    receivers = spark.createDataFrame(
        [(1, "P", 2023, 1, "g1"), (2, "P", 2023, 1, "g2"), (3, "Q", 2023, 1, "g1"), (4, "P", 2023, 1, "none"), (5, "P", 2023, 1, "bad")],
        "stat_id long, player_id string, season int, week int, game_id string")
    games = spark.createDataFrame([("g1", "2023-09-10", "13:00"), ("g2", "2023-09-11", "9:15:00"), ("bad", "2023-09-11", "soon")],
                                  "game_id string, gameday string, gametime string")
    reports = [("P", 2023, 1, at(8, 12), "Out", "None", "Knee"), ("P", 2023, 1, at(9, 12), None, "Full", None),
               ("P", 2023, 1, at(10, 13), "Doubtful", "None", "Hand"), ("P", 2023, 2, at(9, 23), "Out", "None", "Hip")]
    injuries = spark.createDataFrame(reports + reports[:2], "gsis_id string, season int, week int, date_modified timestamp, "
                                                            "report_status string, practice_status string, report_primary_injury string")
    got = {r["stat_id"]: tuple(r)[4:] for r in context.injury_report_features(receivers, games, injuries).collect()}
    nothing = (None,) * 4
    assert got == {1: (None, "Full", None, at(9, 12)), 2: ("Doubtful", "None", "Hand", at(10, 13)),
                   3: nothing, 4: nothing, 5: nothing}


def test_injury_status_effect_counts_every_kept_row(spark):
    panel = spark.createDataFrame([(1, "P", 10.0, 6.0), (2, "P", 4.0, 6.0), (3, "Q", 8.0, 5.0), (4, "Q", None, 5.0),
                                   (5, "PL-00000000000", 9.0, 1.0)],
                                  "stat_id long, player_id string, ppr_points double, ppr_points_rolling_3 double")
    when = datetime.datetime(2023, 9, 8)
    reports = spark.createDataFrame([(1, None, None, None), (2, None, None, when), (3, None, None, None), (4, "Out", None, when),
                                     (5, "Out", None, when)],
                                    "stat_id long, report_status string, practice_status string, reported_at timestamp")
    got = context.injury_status_effect(panel, reports)
    assert rows(got) == [(False, None, None, 2, 2, 9.0, 3.5), (True, None, None, 1, 1, 4.0, -2.0)]
