"""The refitted forecasts of a season against a build and a fit for one week alone."""

import datetime

import pytest
from pyspark.sql import functions as F
from panelcast.models import frame, ridge, walk_forward
from panelcast.operators import history
from panelcast.plans import dataset
from panelcast.sources import tables

SEASON, WEEK, CUTOFF = 2024, 10, datetime.datetime(2024, 11, 7, 1, 15, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def stats(spark, data_root):
    return tables.read_table(spark, f"{data_root}/sf0.01", tables.PLAYER_STATS)


def found(spark, stats, hot_rows=None):
    weeks = spark.createDataFrame([(3, CUTOFF - datetime.timedelta(weeks=7)), (WEEK, CUTOFF)], "target_week int, cutoff timestamp")
    panel = walk_forward.known_panel(stats, weeks, SEASON, "WR", hot_rows).checkpoint()
    return {r.player_id: (r.training_rows, r.prediction)
            for r in walk_forward.forecasts(panel).where(F.col("target_week") == WEEK).collect()}


def test_later_deliveries_change_no_forecast(spark, stats):
    # Made-up corrections that arrive at the cutoff.
    late = stats.where("season >= 2023").withColumns({
        "revision": F.col("revision") + 5, "receptions": F.col("receptions") + 9, "loaded_at": F.lit(CUTOFF)})
    before, after = found(spark, stats), found(spark, stats.union(late), hot_rows=100)
    assert before.keys() == after.keys()
    assert all(after[p] == (n, pytest.approx(x, abs=1e-6)) for p, (n, x) in before.items())


def test_every_line_of_the_week_is_scored(spark):
    forecasts = spark.createDataFrame([(1, "p", 7, 10.0), (1, "q", 7, 5.0), (2, "p", 8, 4.0)],
                                      "target_week int, player_id string, training_rows long, prediction double")
    lines = spark.createDataFrame([(1, "p", SEASON, 1, 12.0), (2, "p", SEASON, 1, 9.0), (3, "q", SEASON, 1, None),
                                   (4, "r", SEASON, 1, 3.0), (5, "p", SEASON - 1, 2, 3.0)],
                                  "stat_id long, player_id string, season int, week int, ppr_points double")
    errors = walk_forward.weekly_errors(walk_forward.scored_forecasts(forecasts, lines, SEASON)).collect()
    assert [tuple(r) for r in errors] == [(SEASON, 1, 7, 2, 10.0, 10.5, 1.5, pytest.approx(2.5 ** 0.5))]


def test_rows_that_no_delivery_changes_are_built_once(spark, stats):
    weeks = spark.createDataFrame([(w, CUTOFF + datetime.timedelta(weeks=w - WEEK)) for w in range(2, 19)], "target_week int, cutoff timestamp")
    panel = walk_forward.known_panel(stats, weeks, SEASON, "WR", None)
    old = panel.where(F.col("season") < SEASON - 1)
    assert old.count() == old.select("stat_id").distinct().count() > 0
    assert old.where(F.size("target_weeks") == 17).count() == old.count()
